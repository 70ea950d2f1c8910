"""Entry point for ``python -m vitalspark``."""

from vitalspark.cli import main

raise SystemExit(main())
