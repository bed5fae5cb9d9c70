"""Text normalisation for codes and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Continuum of Care code: two upper-case letters, a dash, three digits and an
# optional lower-case suffix letter, matched against the whole untrimmed text.
REGION_CODE_PATTERN = r"^[A-Z]{2}-[0-9]{3}[a-z]?\z"

# A normalised county code: exactly five ASCII digits.
FIPS_PATTERN = r"^[0-9]{5}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_fips(c: Column | str) -> Column:
    """County code as five characters.

    One trailing ``.0`` (left by a spreadsheet that stored the code as a
    number) is removed, then the code is left-padded with zeros to five
    characters.  Longer codes are kept whole so that width checks can report
    them, and null stays null.
    """
    col = _col(c)
    code = F.when(col.endswith(".0"), col.substr(F.lit(1), F.length(col) - 2)).otherwise(col)
    return F.lpad(code, F.greatest(F.length(code), F.lit(5)), "0")


def is_valid_fips(c: Column | str) -> Column:
    """True when a normalised county code is exactly five digits."""
    return F.coalesce(_col(c).rlike(FIPS_PATTERN), F.lit(False))


def is_region_code(c: Column | str) -> Column:
    """True when the untrimmed text is a well-formed region code."""
    return F.coalesce(_col(c).rlike(REGION_CODE_PATTERN), F.lit(False))


def _cp1252_controls() -> tuple[str, str]:
    """C1 control characters and what Windows-1252 prints for those bytes.

    Text decoded as ISO-8859-1 turns Windows-1252 punctuation (such as the
    en dash, byte 0x96) into C1 control characters U+0080..U+009F.  The
    mapping is taken from Python's own codec; the five bytes Windows-1252
    leaves unassigned are not translated.
    """
    src, dst = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        src.append(chr(b))
        dst.append(ch)
    return "".join(src), "".join(dst)


# C1 control characters and the Windows-1252 characters they stand for.
CP1252_CONTROLS, CP1252_PRINTED = _cp1252_controls()


def repair_cp1252(c: Column | str) -> Column:
    """Replace each C1 control character with its Windows-1252 character."""
    return F.translate(_col(c), CP1252_CONTROLS, CP1252_PRINTED)


def same_text(c: Column | str, value: str) -> Column:
    """Null-safe equality to a literal: null compares as not equal."""
    return F.coalesce(_col(c) == F.lit(value), F.lit(False))


# Schema of a series document's observation list.
OBSERVATIONS_DDL = "array<struct<date: string, value: string>>"


def observations_from_json(payload: Column | str) -> Column:
    """The ``observations`` list of a JSON series document held as text.

    For documents that arrive as a text column (for example raw responses
    stored in a table) rather than as files; use with ``F.inline`` to get one
    row per observation.  Malformed text gives null.
    """
    doc = F.from_json(_col(payload), f"struct<observations: {OBSERVATIONS_DDL}>")
    return doc["observations"]
