"""Column-cleaning expressions for scraped report cells.

All of these are native Spark expressions, character-reference decoding included, so
no cell leaves the JVM.
"""

from __future__ import annotations

import html
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers used while stripping markup. \u0001 never occurs in scraped text.
_RUN_SEP = "\u0001"
_COMMENT = r"(?s)<!--.*?(?:-->|$)"
_TAG = r"<[A-Za-z/!][^>]*>"
# Unicode white space, as Python's str.strip() sees it.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
_WS = rf"[{WHITE_SPACE}]"
# Markup between two runs, with the white space around it.
_GAP = rf"{_WS}*+{_RUN_SEP}[{WHITE_SPACE}{_RUN_SEP}]*"

# Character references by name; the frequent ones come first, since a map is searched from its start.
_NAMED = {name: html5[name] for name in ("amp;", "nbsp;", "quot;", "lt;", "gt;", "apos;")} | html5
# Some names also count without a semicolon, even when other letters follow.
_OPEN_NAMED = "|".join(sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True))
# Numbers that do not stand for their own code point, by their hexadecimal digits.
_ODD_NUMBERS = {
    f"{n:X}": html.unescape(f"&#{n};")
    for n in [*range(0xA0), *range(0xFDD0, 0xFDF0), *(p + e for p in range(0, 0x110000, 0x10000) for e in (0xFFFE, 0xFFFF))]
    if html.unescape(f"&#{n};") != chr(n)
}

# Hyped sector keywords that earn a listing bonus.
SECTOR_KEYWORDS = ("Solar", "Energy", "Tech", "Defence", "Green")

# A plain decimal number, optionally signed: no NaN, infinity or exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` for an expression that ``use`` repeats, so that a row evaluates it only once."""
    return F.get(F.transform(F.array(value), use), 0)


def utrim(c: Column | str) -> Column:
    """Trim Unicode white space at both ends (Spark's trim removes only spaces)."""
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def _lookup(table: dict[str, str], key: Column) -> Column:
    pairs = "\u0001".join(f"{k}\u0002{v}" for k, v in table.items())
    return F.try_element_at(F.str_to_map(F.lit(pairs), F.lit("\u0001"), F.lit("\u0002")), key)


def _numbered(ref: Column) -> Column:
    """The character of a numeric reference such as ``#8377;`` or ``#x20B9``."""
    decimal = F.nullif(F.regexp_extract(ref, "^#0*([0-9]{1,7});?$", 1), F.lit(""))
    digits = F.coalesce(F.conv(decimal, 10, 16), F.upper(F.nullif(F.regexp_extract(ref, "^#[xX]0*([0-9a-fA-F]{1,6});?$", 1), F.lit(""))))
    known = digits.isNotNull() & ~digits.rlike("^(D[89A-F]..|1[1-9A-F].{4}|[2-9A-F].{5})$")
    # the leading byte-order mark is taken off by the decoder
    own = F.decode(F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(digits, 8, "0"))), "UTF-32")
    return F.when(known, F.coalesce(_lookup(_ODD_NUMBERS, digits), own)).otherwise(F.lit("\ufffd"))


def _decode_after_ampersand(part: Column) -> Column:
    """The decoded text of an ``&`` and what follows it up to the next one."""
    ref = F.regexp_extract(part, r"^(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)", 1)
    rest = F.substr(part, F.length(ref) + 1)
    opening = F.regexp_extract(ref, f"^({_OPEN_NAMED})", 1)
    named = F.coalesce(
        F.concat(_lookup(_NAMED, ref), rest),
        F.concat(_lookup(_NAMED, opening), F.substr(part, F.length(opening) + 1)),
        F.concat(F.lit("&"), part),
    )
    return F.when(ref == "", F.concat(F.lit("&"), part)).when(ref.startswith("#"), F.concat(_numbered(ref), rest)).otherwise(named)


def decode_entities(c: Column | str) -> Column:
    """Decode HTML character references (named and numeric) as browsers do; other cells are passed through untouched."""
    c = col_of(c)
    parts = F.transform(F.split(c, "&"), lambda part, i: F.when(i == 0, part).otherwise(_decode_after_ampersand(part)))
    return F.when(c.rlike("&[^\t\n\f <&;]"), F.array_join(parts, "")).otherwise(c)


def strip_html(c: Column | str) -> Column:
    """Plain text of an HTML cell.

    Comments and tags are dropped, each text run between them is decoded and trimmed,
    empty runs are dropped and the rest joined with no separator, so
    ``<b>A &amp; B</b> <i>x</i>`` gives ``A & Bx``. A ``<`` that does not open a tag
    stays. Null stays null.
    """
    marked = F.regexp_replace(F.regexp_replace(col_of(c), _COMMENT, _RUN_SEP), _TAG, _RUN_SEP)
    return utrim(F.regexp_replace(once(marked, decode_entities), _GAP, ""))


def clean_name(raw: Column | str) -> Column:
    """Company join key from a raw name cell.

    Null or empty gives ``Unknown``. Otherwise: strip markup; ``&`` becomes ``and``;
    drop the literal ``Ltd.`` and ``Limited``; collapse double spaces in one pass; cut
    an exchange suffix (``NSE SME``...) to the end; cut a trailing `` IPO...`` badge;
    cut a badge fused to the name (``AcmeIPOU``, ``AcmeIPOL@178 (2%)``).
    """
    raw = col_of(raw)
    s = strip_html(raw)
    s = F.replace(s, F.lit("&"), F.lit("and"))
    s = F.replace(s, F.lit("Ltd."), F.lit(""))
    s = F.replace(s, F.lit("Limited"), F.lit(""))
    s = F.replace(s, F.lit("  "), F.lit(" "))
    s = utrim(F.regexp_replace(s, r"(?isU)(BSE|NSE)\s*SME.*", ""))
    s = utrim(F.regexp_replace(s, r"(?iU)\s+IPO[A-Z]*(@.*)?(\(.*\))?$", ""))
    s = strip_fused_badge(s)
    return F.when(raw.isNull() | (raw == ""), F.lit("Unknown")).otherwise(s)


def strip_fused_badge(s: Column | str) -> Column:
    """Remove a status badge fused to the end of a name (case-sensitive)."""
    return F.regexp_replace(col_of(s), r"IPO(?:U|O|C|CT|LT|CAllotted|L@.*)$", "")


def read_plain_number(c: Column | str, default: float | None = 0.0) -> Column:
    """A plain decimal number after trimming, else ``default``."""
    val = once(utrim(c), lambda t: F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double")))
    return F.coalesce(val, F.lit(default).cast("double")) if default is not None else val


def is_blank_or_dash(c: Column) -> Column:
    return c.isNull() | (c == "") | (c == "-")


def parse_amount(raw: Column | str) -> Column:
    """Rupee amount such as a GMP cell: first signed number, commas dropped, else 0."""
    raw = col_of(raw)
    m = F.regexp_extract(strip_html(raw), r"(-?[0-9][0-9,]*(?:\.[0-9]+)?)", 1)
    val = F.replace(m, F.lit(","), F.lit("")).try_cast("double")
    return F.when(is_blank_or_dash(raw), F.lit(0.0)).otherwise(F.coalesce(val, F.lit(0.0)))


def _unsigned(c: Column) -> Column:
    """An unsigned decimal number, else null."""
    return once(c, lambda t: F.when(t.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"), t.try_cast("double")))


def _upper_end(s: Column, style: str) -> Column:
    if style == "dash":
        return F.when(s.contains("-"), F.substring_index(s, "-", -1)).otherwise(s)
    at = F.locate(" to ", F.lower(s))
    return F.when(at > 0, s.substr(at + 4, F.lit(1 << 30))).otherwise(s)


def parse_price_band(raw: Column | str, style: str) -> Column:
    """Upper end of a price band, else the single price, else 0.

    ``style='dash'`` (premium feed) takes the part after the last ``-``;
    ``style='to'`` (price feed) the part after the first `` to `` in any case.
    """
    raw = col_of(raw)
    if style not in ("dash", "to"):
        raise ValueError(f"unknown price band style {style!r}")
    part = once(strip_html(raw), lambda s: _upper_end(s, style))
    price = F.coalesce(_unsigned(F.regexp_replace(part, r"[^0-9.]", "")), F.lit(0.0))
    return F.when(is_blank_or_dash(raw), F.lit(0.0)).otherwise(price)


def parse_issue_size(raw: Column | str) -> Column:
    """Issue size in crore: first run of digits and dots after stripping markup and commas."""
    s = F.replace(strip_html(col_of(raw)), F.lit(","), F.lit(""))
    return F.coalesce(_unsigned(F.regexp_extract(s, r"([0-9.]+)", 1)), F.lit(0.0))


def parse_fund_multiple(raw: Column | str) -> Column:
    """Fundamentals multiple: ``1,234.5x`` gives 1234.5; ``~`` or ``-`` marks delayed data (0)."""
    return once(
        strip_html(raw),
        lambda s: F.when(s.contains("~") | s.contains("-"), F.lit(0.0)).otherwise(read_plain_number(F.translate(s, "x,", ""))),
    )


def parse_sub_multiple(raw: Column | str) -> Column:
    """Subscription multiple: the cell read as a plain number as it is, else 0."""
    return read_plain_number(col_of(raw))


def parse_listing_date(raw: Column | str, year: int = 2025) -> Column:
    """ISO ``yyyy-m-d`` date, else a ``12-Dec`` day-month in ``year``, else null."""
    raw = col_of(raw)
    iso = F.when(raw.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(raw, "yyyy-M-d"))
    dm = F.when(
        raw.rlike(r"^[0-9]{1,2}-[A-Za-z]{3}$"),
        F.try_to_date(F.concat(raw, F.lit(f"-{year:04d}")), "d-MMM-yyyy"),
    )
    return F.when(is_blank_or_dash(raw), F.lit(None).cast("date")).otherwise(F.coalesce(iso, dm))


def listing_marker_price(name_raw: Column | str) -> Column:
    """Listing price from the ``L@<number>`` marker of a raw premium name, else null."""
    return _unsigned(F.regexp_extract(strip_html(name_raw), r"L@([0-9.]*)", 1))


def listing_status(listing_price: Column) -> Column:
    return F.when(listing_price > 0, F.lit("Listed")).otherwise(F.lit("Upcoming"))


def fiscal_year(ts: Column | str) -> Column:
    """April-to-March fiscal year label such as ``2025-26`` (end year zero-padded)."""
    start = F.year(F.add_months(F.to_date(col_of(ts)), -3))
    return F.format_string("%d-%02d", start, (start + 1) % 100)


def keyword_flag(name: Column | str, keywords=SECTOR_KEYWORDS) -> Column:
    """1 if the lower-cased name contains any lower-cased keyword as a substring."""
    low = F.lower(col_of(name))
    hit = F.lit(False)
    for k in keywords:
        hit = hit | F.coalesce(low.contains(k.lower()), F.lit(False))
    return hit.cast("int")


def iso_date_text(c: Column | str) -> Column:
    """A stored ``yyyy-mm-dd`` text as a date; ``0.0``, empty, null or other text give null."""
    c = col_of(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
