"""Default keywords and templates for the license scan."""

# Phrases that identify a license by exact word-sequence match, mapped to their labels.
LICENSE_KEYWORDS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Standard notices and distinctive sentences from common licenses, keyed by label.
LICENSE_TEMPLATES = {
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "gpl": (
        "under the GNU General Public License",
        "SPDX-License-Identifier: GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
    ),
    "lgpl": (
        "under the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation",
    ),
    "agpl": (
        "under the GNU Affero General Public License",
        "SPDX-License-Identifier: AGPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation",
    ),
    "bsd": (
        "SPDX-License-Identifier: BSD Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "cc0": ("CC0 1.0 Universal Public Domain Dedication",),
    "cc-by": (
        "Licensed under CC BY 4.0",
        "licensed under a Creative Commons Attribution License",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0",
        "licensed under a Creative Commons Attribution-ShareAlike License",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial License",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0",
        "licensed under a Creative Commons Attribution-NoDerivatives License",
    ),
    "all-rights-reserved": ("All rights reserved.",),
}
