"""Finding and redacting credentials in text, with SQL expressions alone.

Three fixed patterns catch the well-known shapes. Beyond them, every long run of one character class is a
candidate: a window slides along it, and the run is a secret if the Shannon entropy of some window reaches the
class's threshold. The window keeps a count per character and updates the entropy from the two counts that
change, so the cost is linear in the run. An allow-list suppresses candidates that look random but are harmless.
"""

import math
import string
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.sql import let, listed, eval_once, string_list, string_literal


class SecretPattern(NamedTuple):
    """A secret is ``group`` of a match, if it has ``min_length`` characters. The group must end the match."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """A run of ``alphabet`` is a secret if ``window`` of its characters carry ``min_bits`` each."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


ASSIGNMENT = SecretPattern(
    "assign",
    r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    1,
    6,
)
ACCESS_KEY = SecretPattern("access", "AKIA[A-Z0-9]{16,}", min_length=20)
HEX_STRING = SecretPattern("hex", "[0-9a-f]{24,}", min_length=24)
PATTERN_KINDS = (ASSIGNMENT.kind, ACCESS_KEY.kind, HEX_STRING.kind)

CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.7),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.1
    ),
)

# Harmless candidates: words and paths, plain numbers, UUIDs, placeholders and spelled-out alphabets.
ALLOWED_VALUE_PATTERNS = (
    r"^\D*$",
    r"^\d*$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"(?i)example|sample|dummy|placeholder|xxxxxx",
    r"(?i)abcdefgh|0123456789",
)

# Text that announces a harmless candidate: checksums, revisions and inline media.
ALLOWED_PREFIX_PATTERNS = (
    r"""(?i)\b(md5|sha-?\d+|checksum|digest|integrity|etag|commit|revision)[\s:="']*\z""",
    r";base64,\z",
)

_PREFIX_LENGTH = 32
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class ScanSettings:
    """The character classes, and the allow-list as regular expressions for a candidate and the text before it.

    The span of an assignment is its value, or with ``whole_matches`` everything from its keyword to the value's end.
    """

    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allowed_values: tuple[str, ...] = ALLOWED_VALUE_PATTERNS
    allowed_leads: tuple[str, ...] = ALLOWED_PREFIX_PATTERNS
    whole_matches: bool = False


def find_secrets(
    documents: DataFrame, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of ``kind``, ``start`` and ``end``, for each row.

    Positions count code points from 0, and ends are exclusive. Secrets are ordered by start, then by kind as
    this module lists them, and those of different kinds may overlap. The allow-list never suppresses a fixed
    pattern. A null or empty text has none; null or repeated ids and further columns make no difference.
    """
    return documents.selectExpr(
        "doc_id", f"{eval_once(_secrets_sql(settings))} AS secrets"
    )


def redact_secrets(
    documents: DataFrame,
    settings: ScanSettings = ScanSettings(),
    mask: str = "[SECRET]",
) -> DataFrame:
    """The same rows and columns, with ``mask`` in the place of each secret, or overlap of secrets, in ``text``.

    A text without secrets is unchanged, also if it is null.
    """
    reach = _prefix_scan_sql("greatest", "transform(found, s -> s.end)")
    before = "substring(text, coalesce(get(reach, i - 1), 0) + 1, s.start - coalesce(get(reach, i - 1), 0))"
    parts = f"transform(found, (s, i) -> IF(s.start < get(reach, i - 1), '', {before} || {string_literal(mask)}))"
    masked = let(
        "reach",
        reach,
        f"array_join({parts}, '') || substring(text, array_max(reach) + 1)",
    )
    redacted = let(
        "found", _secrets_sql(settings), f"IF(size(found) = 0, text, {masked})"
    )
    return documents.withColumn("text", F.expr(redacted))


def _secrets_sql(settings: ScanSettings) -> str:
    """The ordered secrets of ``text``. Two cheap tests spare most texts the scans that cannot match."""
    alphabet = (
        string.ascii_letters
        + string.digits
        + "".join(each.alphabet for each in settings.classes)
    )
    shortest = min(
        ACCESS_KEY.min_length,
        HEX_STRING.min_length,
        *(each.window for each in settings.classes),
    )
    in_runs = [
        _pattern_spans_sql(ACCESS_KEY, settings),
        _pattern_spans_sql(HEX_STRING, settings),
    ]
    in_runs += [_entropy_spans_sql(each, settings) for each in settings.classes]
    found = (
        f"IF(contains(text, '=') OR contains(text, ':'), {_pattern_spans_sql(ASSIGNMENT, settings)}, array())"
        f" || IF(text RLIKE {string_literal(_alphabet_run_regex(alphabet, shortest))}, concat({listed(in_runs)}), array())"
    )
    kinds = f"array({string_list([*PATTERN_KINDS, *(each.kind for each in settings.classes)])})"
    keyed = f"transform({found}, s -> named_struct('start', s.start, 'rank', array_position({kinds}, s.kind), 's', s))"
    return f"transform(sort_array({keyed}), keyed -> keyed.s)"


def _alphabet_run_regex(alphabet: str, min_length: int) -> str:
    """A pattern for whole runs of the alphabet's characters."""
    members = "".join(
        character if character.isalnum() else f"\\{character}"
        for character in sorted(set(alphabet))
    )
    return f"(?<![{members}])[{members}]{{{min_length},}}"


def _pattern_spans_sql(secret: SecretPattern, settings: ScanSettings) -> str:
    spanned, value = secret.group, "m.value"
    if settings.whole_matches and secret.group:
        spanned = 0
        value = (
            f"regexp_extract(m.value, {string_literal(secret.pattern)}, {secret.group})"
        )
    return _spans_sql(
        secret.kind,
        _regex_matches_sql(secret.pattern, spanned),
        f"length({value}) >= {secret.min_length}",
    )


def _entropy_spans_sql(characters: CharacterClass, settings: ScanSettings) -> str:
    tests = [
        f"m.value NOT RLIKE {string_literal(pattern)}"
        for pattern in settings.allowed_values
    ]
    tests += [
        f"m.lead NOT RLIKE {string_literal(pattern)}"
        for pattern in settings.allowed_leads
    ]
    tests.append(
        f"{max_window_entropy_sql('m.value', characters)} >= {characters.min_bits}"
    )
    return _spans_sql(
        characters.kind,
        _regex_matches_sql(
            _alphabet_run_regex(characters.alphabet, characters.window), 0
        ),
        " AND ".join(tests),
    )


def _spans_sql(kind: str, matches: str, condition: str) -> str:
    span = f"named_struct('kind', {string_literal(kind)}, 'start', m.end - length(m.value), 'end', m.end)"
    return f"transform(filter({matches}, m -> {condition}), m -> {span})"


def _regex_matches_sql(pattern: str, group: int) -> str:
    """The ``value`` of a group in each leftmost match in ``text``, its ``end``, and the ``lead`` just before it.

    SQL has no function for the positions of all matches. Each match is therefore also extracted together with
    the text since the previous one, and the lengths of those stretches are summed.
    """
    since_previous = r"\G(?s:.*?)" + pattern
    lead = (
        f"right(left(stretches[i], length(stretches[i]) - length(v)), {_PREFIX_LENGTH})"
    )
    located = f"transform(hits, (v, i) -> named_struct('value', v, 'end', ends[i], 'lead', {lead}))"
    located = let(
        "ends",
        _prefix_scan_sql("try_add", "transform(stretches, s -> length(s))"),
        located,
    )
    located = let(
        "stretches",
        f"regexp_extract_all(text, {string_literal(since_previous)}, 0)",
        located,
    )
    hits = f"regexp_extract_all(text, {string_literal(pattern)}, {group})"
    return let("hits", hits, f"IF(size(hits) = 0, array(), {located})")


def _prefix_scan_sql(function: str, numbers: str) -> str:
    """The running sums or maxima of non-negative numbers, by doubling: appending one by one would be quadratic."""
    step = f"transform(done, (n, i) -> {function}(n, coalesce(get(done, i - shiftleft(1, power)), 0)))"
    powers = "sequence(0, int(log2(size(numbers) + 1)))"
    return let(
        "numbers", numbers, f"aggregate({powers}, numbers, (done, power) -> {step})"
    )


def max_window_entropy_sql(run: str, characters: CharacterClass) -> str:
    """SQL for the highest entropy of any window of ``run``, in bits per character; null if it is too short.

    With counts ``c``, a window of ``w`` characters has the entropy ``log2(w) - sum(c * log2(c)) / w``. That sum,
    the *mass*, is kept in whole millionths so that no rounding error builds up along the run.
    """
    window = characters.window
    mass = [
        round(count * math.log2(max(count, 1)) * _FIXED_POINT_SCALE)
        for count in range(window + 2)
    ]
    gains = f"array({listed(f'{mass[count + 1] - mass[count]}L' for count in range(window + 1))})"
    codes = f"transform(split({run}, ''), c -> instr({string_literal(characters.alphabet)}, c) - 1)"
    entering = "codes[i]"
    leaving = f"get(codes, i - {window})"
    change = f"{gains}[w.counts[{entering}]] - IF(i < {window}, 0, {gains}[w.counts[{leaving}] - 1])"
    slid = let(
        "mass",
        f"w.mass + IF({entering} = {leaving}, 0, {change})",
        f"named_struct('counts', transform(w.counts, (n, c) -> n + int(c = {entering}) - int(c <=> {leaving})),"
        f" 'mass', mass, 'lowest', IF(i + 1 < {window}, NULL, least(w.lowest, mass)))",
    )
    empty = f"named_struct('counts', array_repeat(0, {len(characters.alphabet)}), 'mass', 0L, 'lowest', bigint(NULL))"
    bits = f"({mass[window]}L - w.lowest) / {window * _FIXED_POINT_SCALE}D"
    return let(
        "codes",
        codes,
        f"aggregate(sequence(0, size(codes) - 1), {empty}, (w, i) -> {slid}, w -> {bits})",
    )
