"""Parsing of the text that meters and weather stations send.

Both parsers are plain Spark expressions, so they run inside whole-stage code
generation instead of a Python worker.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp spellings accepted for meter readings, tried in this order; the
# first pattern that parses the whole text wins.  Single-letter fields accept
# both padded and unpadded numbers.  Day-first without seconds comes before
# month-first with seconds, and day-first with seconds is tried last.
READING_TIMESTAMP_FORMATS = (
    ("iso_espace", "yyyy-M-d H:m:s"),
    ("iso_t", "yyyy-M-d'T'H:m:s"),
    ("jour_mois", "d/M/yyyy H:m"),
    ("mois_jour_secondes", "M/d/yyyy H:m:s"),
    ("jour_mois_secondes", "d/M/yyyy H:m:s"),
)

# Weather stations never send day-first text with seconds.
WEATHER_TIMESTAMP_FORMATS = READING_TIMESTAMP_FORMATS[:4]

# A number after a decimal comma has been turned into a point.  Spark's own
# cast also accepts suffixes such as 12d or NaN, which this guard rejects.
# ``\z`` is the very end; ``$`` would let a final line break pass.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# What the audit calls a plain number: optional minus, digits, one optional
# point or comma.
PLAIN_NUMBER_PATTERN = r"^-?[0-9]+[.,]?[0-9]*\z"


def _as_column(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _colons(c: Column) -> Column:
    return F.length(c) - F.length(F.replace(c, F.lit(":"), F.lit("")))


def _could_match(c: Column, fmt: str) -> Column:
    """A cheap necessary condition for ``fmt`` to parse ``c``: the literal
    separators the pattern requires are present.  It spares the parser the
    exceptions it raises internally on every failed attempt."""
    need_colons = fmt.count(":")
    test = _colons(c) == need_colons
    if "/" in fmt:
        test = test & c.contains("/")
    if "'T'" in fmt:
        test = test & c.contains("T")
    elif "-" in fmt:
        test = test & c.contains("-") & c.contains(" ")
    return test


# The accepted spellings with padded numbers, which nearly all texts have.
_PADDED = r"^(?:Y-D-D[ T]D:D:D|D/D/Y D:D(?::D)?)\z".replace("Y", "[1-9][0-9]{3}").replace("D", "[0-9]{2}")


def _parse_padded(c: Column, fmt: str) -> Column:
    """The time of a padded text if it is written in ``fmt``, else NULL.

    The text is put in ISO order, which Spark casts much faster than it
    applies a pattern.
    """
    if "/" not in fmt:
        return F.when((c.substr(5, 1) == "-") & (c.substr(11, 1) == ("T" if "'T'" in fmt else " ")), c.try_cast("timestamp"))
    first, second = c.substr(1, 2), c.substr(4, 2)
    month, day = (first, second) if fmt.startswith("M") else (second, first)
    iso = F.concat(c.substr(7, 4), F.lit("-"), month, F.lit("-"), day, c.substr(11, 9))
    return F.when((c.substr(3, 1) == "/") & (F.length(c) == (19 if fmt.endswith(":s") else 16)), iso.try_cast("timestamp"))


def parse_timestamp(c, formats=READING_TIMESTAMP_FORMATS) -> Column:
    """First full match of ``formats``; impossible dates and junk give NULL.

    Padded texts are cast.  On the others, each format is only attempted if
    the text holds the separators it requires.  The wall-clock text is read in
    the session time zone, which the jobs pin to UTC.
    """
    c = _as_column(c)
    known = {fmt for _, fmt in READING_TIMESTAMP_FORMATS}
    attempts = F.coalesce(*[F.when(_could_match(c, fmt), F.try_to_timestamp(c, F.lit(fmt))) for _, fmt in formats])
    if not {fmt for _, fmt in formats} <= known:
        return attempts
    return F.when(c.rlike(_PADDED), F.coalesce(*[_parse_padded(c, fmt) for _, fmt in formats])).otherwise(attempts)


def timestamp_format_label(c, formats=READING_TIMESTAMP_FORMATS, other="invalide") -> Column:
    """Label of the first pattern that parses the whole text, else ``other``."""
    c = _as_column(c)
    expr = None
    for label, fmt in formats:
        test = _could_match(c, fmt) & F.try_to_timestamp(c, F.lit(fmt)).isNotNull()
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr.otherwise(F.lit(other))


def normalize_number_text(c, strip_quotes=False) -> Column:
    """Text of a number with a decimal point; optionally trimmed and unquoted."""
    c = _as_column(c).cast("string")
    if strip_quotes:
        c = F.translate(F.trim(c), "\"'", "")
    return F.replace(c, F.lit(","), F.lit("."))


def parse_number(c, strip_quotes=False) -> Column:
    """Double value of a number that may use a decimal comma; junk gives NULL.

    ``strip_quotes`` first trims surrounding spaces and removes quote marks,
    as weather stations quote some values.
    """
    text = normalize_number_text(c, strip_quotes)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
