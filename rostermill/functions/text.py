"""Column expressions that clean and normalize roster values.

Everything here returns a Spark ``Column`` built from built-in functions, so it
runs inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.isspace() sees it: Java's (?U)\s plus the
# four information separators U+001C..U+001F.
WS_CLASS = r"[\s\x1c-\x1f]"
_WS_RUN_RE = r"(?U)" + WS_CLASS + r"+"
# The same characters one by one: trimming a set of characters is cheaper than a regular expression.
WHITESPACE = "\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) \
    + "\u2028\u2029\u202f\u205f\u3000"

# Date forms accepted by normalize_date: four-digit years, one or two digits elsewhere, and with some
# separators a time of day.  Each has a pattern that picks year, month and day.
_TIME = r"(" + WS_CLASS + r"+([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9])?"
_DM = r"[0-9]{1,2}"
DATE_FORMS = [
    (rf"(?U)^[0-9]{{4}}(-{_DM}-{_DM}{_TIME}|\.{_DM}\.{_DM})\z",
     rf"(?s)^([0-9]{{4}}).({_DM}).({_DM}).*", "$1-$2-$3"),
    (rf"(?U)^{_DM}(\.{_DM}\.[0-9]{{4}}{_TIME}|/{_DM}/[0-9]{{4}}{_TIME}|-{_DM}-[0-9]{{4}})\z",
     rf"(?s)^({_DM}).({_DM}).([0-9]{{4}}).*", "$3-$2-$1"),
]

# Dates as normalize_date and pad_date leave them.  Most values come in this form, and telling so
# takes one expression where the full rules take dozens.
PLAIN_DATE = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}\z"

# Day and month of a dotted date, each as a minus sign, if any, and digits without leading zeros.
_NUMBER = r"\s*(?:\+|(-))?0*([0-9]+)\s*\."
DAY_AND_MONTH = "^" + _NUMBER + _NUMBER

# Values that a dedup key treats as missing (text left by earlier spreadsheet tools).
MISSING_TOKENS = ["nan", "None", "NaT"]

# First characters that make a spreadsheet read a value as a formula.
FORMULA_LEADERS = r"^[=+@|\t\r\n]"
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim leading and trailing Unicode whitespace (no-break space and tabs included)."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def collapse_ws(c) -> Column:
    """Replace every run of Unicode whitespace with one space."""
    return F.regexp_replace(col_(c), _WS_RUN_RE, " ")


def clean_cell(c) -> Column:
    """Strip a grid cell, make blanks null and drop the ``.0`` of whole numbers."""
    s = strip_ws(c)
    return F.when(s != "", F.regexp_replace(s, r"^([+-]?[0-9]+)\.0+\z", "$1"))


def clean_cells(c) -> Column:
    """clean_cell over every element of an array of cells, keeping length and order."""
    return F.transform(col_(c), clean_cell)


def normalize_date(c) -> Column:
    """Render a date text as dd.MM.yyyy when one of DATE_FORMS parses it as a real date.

    Blank text gives null; text that does not parse comes back trimmed.
    """
    s = strip_ws(c)
    as_date = F.coalesce(*[F.when(s.rlike(form), F.regexp_replace(s, parts, iso).try_cast("date"))
                           for form, parts, iso in DATE_FORMS])
    return (F.when(col_(c).rlike(PLAIN_DATE), col_(c)).when(s == "", F.lit(None).cast("string"))
            .otherwise(F.coalesce(F.date_format(as_date, "dd.MM.yyyy"), s)))


def calendar_date(c) -> Column:
    """The date that a text of any accepted form names; null if no calendar has it."""
    return F.call_function("try_to_date", normalize_date(c), F.lit("dd.MM.yyyy"))


def pad_date(c) -> Column:
    """Pad day and month of a three-part dotted date to two digits, with no calendar check."""
    c = col_(c)
    bare = F.regexp_replace(c, DAY_AND_MONTH, "$1$2.$3$4.")
    # A day or month of one digit, without a sign, is followed by a dot.
    padded = F.regexp_replace(bare, r"(^|\.)([0-9])(?=\.)", "$10$2")
    return F.when(c.rlike(PLAIN_DATE), c).when(c.rlike(DAY_AND_MONTH + r"[^.]*\z"), padded).otherwise(c)


def key_part(c) -> Column:
    """One dedup-key part: trimmed, inner whitespace collapsed, missing tokens as ''.

    Every whitespace run becomes one space first, so a plain space trim then
    finishes the job with a single regular expression per value.
    """
    k = F.trim(collapse_ws(col_(c)))
    return F.when(k.isNull() | k.isin(*MISSING_TOKENS), F.lit("")).otherwise(k)


def name_key(c) -> Column:
    return F.replace(F.upper(key_part(c)), F.lit("Ё"), F.lit("Е"))


def date_key(c) -> Column:
    return pad_date(key_part(c))


def escape_formula(c) -> Column:
    """Prefix an apostrophe to values a spreadsheet would run as a formula; null gives ''."""
    c = col_(c)
    risky = c.rlike(FORMULA_LEADERS) | (c.startswith("-") & ~c.rlike(PLAIN_NUMBER))
    return F.when(c.isNull(), F.lit("")).when(risky, F.concat(F.lit("'"), c)).otherwise(c)


def assemble_name(surname, given, patronymic) -> Column:
    """Join the trimmed non-null name parts with one space (a blank part still takes a slot)."""
    return F.concat_ws(" ", *[strip_ws(col_(p)) for p in (surname, given, patronymic)])


def row_text(cells, sep: str = " ") -> Column:
    """Non-null cells joined by ``sep`` and lower-cased."""
    return F.lower(F.concat_ws(sep, col_(cells)))


def header_text(c) -> Column:
    """A header cell as column lookup compares it: trimmed, lower-cased, newlines as spaces."""
    return F.replace(F.lower(strip_ws(c)), F.lit("\n"), F.lit(" "))


def contains_all(text, keywords) -> Column:
    """True when every keyword of an array column occurs in text."""
    return F.forall(col_(keywords), lambda k: F.contains(col_(text), k))


def contains_any_literal(text, words) -> Column:
    text = col_(text)
    cond = F.lit(False)
    for w in words:
        cond = cond | F.contains(text, F.lit(w))
    return cond


def dmy_dates(c) -> Column:
    """All dd.mm.yyyy shaped dates in a text, in order, not checked against a calendar."""
    return F.regexp_extract_all(col_(c), F.lit(r"([0-9]{2}\.[0-9]{2}\.[0-9]{4})"), 1)


def strip_html(c) -> Column:
    """HTML body to text: lower-case br tags become newlines, other tags go, three entities decode."""
    s = F.regexp_replace(col_(c), r"<br ?/?>", "\n")
    s = F.regexp_replace(s, r"<[^>]*>", "")
    s = F.replace(s, F.lit("&quot;"), F.lit('"'))
    s = F.replace(s, F.lit("&amp;"), F.lit("&"))
    return F.replace(s, F.lit("&nbsp;"), F.lit(" "))


def sender_address(c) -> Column:
    """Address inside <...> of a From header, else the whole header; trimmed and lower-cased."""
    c = col_(c)
    inner = F.regexp_extract(c, r"<([^>]*)>", 1)
    return F.lower(F.trim(F.when(c.rlike(r"<[^>]*>"), inner).otherwise(c)))


def message_identity(message_id="message_id", uid="uid") -> Column:
    """A message's identity: its Message-ID, else ``uid:<uid>``."""
    return F.coalesce(col_(message_id), F.concat(F.lit("uid:"), col_(uid).cast("string")))


def base_name(c) -> Column:
    """File name after its last slash or backslash."""
    return F.regexp_extract(col_(c), r"([^/\\]*)\z", 1)


def safe_base_name(filename) -> Column:
    """Base name with control and path-reserved characters as ``_``, cut to 200 characters
    while keeping the extension (text from the last dot)."""
    base = F.regexp_replace(base_name(filename), r'[\x00-\x1f<>:"/\\|?*]', "_")
    ext = F.regexp_extract(base, r"(\.[^.]*)\z", 1)
    stem_len = F.length(base) - F.length(ext)
    cut = F.concat(F.substring(F.substring(base, F.lit(1), stem_len), F.lit(1), 200 - F.length(ext)), ext)
    return F.when(F.length(base) > 200, cut).otherwise(base)


def stored_name(filename, uid) -> Column:
    """Name a mail attachment is stored under: ``<uid>_<safe base name>``."""
    return F.concat(col_(uid).cast("string"), F.lit("_"), safe_base_name(filename))


# SQL stating the expected escape of every distinct master text value (tables as views by name).
ESCAPE_FORMULAS_SQL = """
WITH v AS (SELECT DISTINCT unnest([full_name, birth_date, policy_no, coverage_start, coverage_end, insurer,
                                   policyholder, clinic, clinic_id, policy_comment, source_file]) AS raw
           FROM roster_master)
SELECT raw, CASE WHEN raw IS NULL THEN ''
                 WHEN regexp_matches(raw, '^[=+@|\\t\\r\\n]')
                      OR (starts_with(raw, '-') AND NOT regexp_matches(raw, '^-?[0-9]+(\\.[0-9]+)?$'))
                 THEN '''' || raw ELSE raw END AS escaped
FROM v
"""

_WS_SQL = "[\\t\\n\\x{0b}\\f\\r\\x{1c}-\\x{1f}\\x{85}\\pZ]"
_SQL_FORMS = [
    ("timed", "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}", "%Y-%m-%d %H:%M:%S"),
    ("timed", "[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}", "%d.%m.%Y %H:%M:%S"),
    ("timed", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}", "%d/%m/%Y %H:%M:%S"),
    ("s", "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "%Y-%m-%d"),
    ("s", "[0-9]{1,2}\\.[0-9]{1,2}\\.[0-9]{4}", "%d.%m.%Y"),
    ("s", "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%d/%m/%Y"),
    ("s", "[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "%d-%m-%Y"),
    ("s", "[0-9]{4}\\.[0-9]{1,2}\\.[0-9]{1,2}", "%Y.%m.%d"),
]
# SQL stating the expected normalization of every distinct grid cell (tables as views by name).
NORMALIZE_DATES_SQL = f"""
WITH c AS (SELECT DISTINCT unnest(cells) AS raw FROM sheet_rows),
s AS (SELECT raw, regexp_replace(raw, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') AS s FROM c WHERE raw IS NOT NULL),
t AS (SELECT raw, s, regexp_replace(s, '{_WS_SQL}+', ' ', 'g') AS timed FROM s)
SELECT raw, CASE WHEN s = '' THEN NULL ELSE coalesce({", ".join(
    f"CASE WHEN regexp_full_match({src}, '{guard}') THEN strftime(try_strptime({src}, '{fmt}'), '%d.%m.%Y') END"
    for src, guard, fmt in _SQL_FORMS)}, s) END AS normalized
FROM t
"""

# SQL stating the expected padding of every distinct master date text (tables as views by name).
PAD_DATES_SQL = """
WITH v AS (SELECT DISTINCT unnest([coverage_start, coverage_end, birth_date]) AS raw FROM roster_master),
p AS (SELECT raw, string_split(raw, '.') AS sp FROM v WHERE raw IS NOT NULL)
SELECT raw, CASE WHEN len(sp) = 3 AND regexp_full_match(sp[1], '\\s*[+-]?[0-9]{1,18}\\s*')
                      AND regexp_full_match(sp[2], '\\s*[+-]?[0-9]{1,18}\\s*')
                 THEN printf('%02d', CAST(trim(sp[1]) AS BIGINT)) || '.' || printf('%02d', CAST(trim(sp[2]) AS BIGINT))
                      || '.' || sp[3]
                 ELSE raw END AS padded
FROM p
"""

# SQL stating the expected cleaned grid (tables registered as views by name).
CLEAN_CELLS_SQL = f"""
SELECT file_id, sheet_idx, row_idx, list_transform(cells, lambda x:
  CASE WHEN x IS NULL THEN NULL
       WHEN regexp_replace(x, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') = '' THEN NULL
       WHEN regexp_full_match(regexp_replace(x, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'), '[+-]?[0-9]+\\.0+')
         THEN regexp_extract(regexp_replace(x, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g'), '^([+-]?[0-9]+)\\.0+$', 1)
       ELSE regexp_replace(x, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g') END) AS cells
FROM sheet_rows
"""
