"""Column-level parsers for the four free-text fields of a listing card.

Every function here maps Columns to Columns with built-in expressions only,
so the whole cleaning chain compiles into one whole-stage-codegen projection
and never leaves the JVM.  The rules follow the database procedures the
listing workload was first written in: positions are 1-based, a missing
marker yields NULL, and a failed number conversion yields NULL instead of
aborting the load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# A lone sign, or an optional sign then one or more digits, dots and commas:
# the shapes the first word of a facts line may take to count as a number.
_NUMERIC_WORD = r"\A([+-]|[+-]?[0-9.,]+)\z"
_BLANK_OR_SIGN = r"\A[+-]?\z"
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c: Column | str) -> Column:
    """Lower-case ASCII letters only; the string keeps its length.

    Marker searches ignore case but must report positions in the original
    text, which a full Unicode lower-casing could shift.  Text that is
    all ASCII (as many characters as bytes) takes the fast built-in
    lower-casing, which is the same there; other text maps A-Z by table.
    """
    c = _col(c)
    return F.when(F.length(c) == F.octet_length(c), F.lower(c)).otherwise(F.translate(c, _UPPER, _LOWER))


def substr_from(c: Column, pos: Column) -> Column:
    """The rest of ``c`` from 1-based position ``pos``."""
    return F.call_function("substr", c, pos)


def locate_from(needle: str, c: Column, pos: Column) -> Column:
    """1-based position of ``needle`` in ``c`` at or after ``pos``; 0 if absent."""
    return F.call_function("locate", F.lit(needle), c, pos)


def lenient_int(c: Column | str) -> Column:
    """Text to int the way the staging database converted it.

    Spaces are trimmed; a blank string or a lone sign converts to 0; an
    optionally signed run of digits converts to that number, or NULL past
    the 32-bit range; anything else is NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(_BLANK_OR_SIGN), F.lit(0)).when(
        t.rlike(_SIGNED_DIGITS), t.try_cast("int")
    )


def house_id_from(links: Column, marker: Column) -> Column:
    """House id given the 1-based position of the first '_zpid' marker (0 if absent)."""
    head = links.substr(F.lit(1), marker - 1)
    return F.when((marker > 0) & (F.instr(head, "/") > 0), F.substring_index(head, "/", -1))


def parse_house_id(links: Column | str) -> Column:
    """Listing id: the text between the last '/' before the first '_zpid' and that marker.

    The marker matches in any case.  NULL when the marker or a preceding '/'
    is missing; the id need not be digits and may be empty.
    """
    links = _col(links)
    return house_id_from(links, F.instr(ascii_lower(links), "_zpid"))


def address_from(a: Column, c1: Column, c2: Column) -> dict[str, Column]:
    """Address parts given the positions of the first two commas (0 if absent)."""
    has_two = (c1 > 0) & (c2 > 0)
    street = F.when(c1 > 0, a.substr(F.lit(1), c1 - 1)).otherwise(a)
    city = F.when(has_two, F.ltrim(a.substr(c1 + 1, c2 - c1 - 1)))
    state = F.when(has_two, F.ltrim(a.substr(c2 + 1, F.lit(3))))
    trimmed = F.rtrim(a)
    zip_code = F.when(F.length(trimmed) >= 5, F.right(trimmed, F.lit(5)))
    return {"street": street, "city": city, "state": state, "zip_code": zip_code}


def address_commas(a: Column) -> tuple[Column, Column]:
    """Positions of the first and second comma of an address (0 if absent)."""
    c1 = F.instr(a, ",")
    return c1, locate_from(",", a, c1 + 1)


def parse_address(address: Column | str) -> dict[str, Column]:
    """Split 'street, city, ST zip' by comma position.

    street is the text before the first comma (the whole text without one);
    city lies between commas one and two, left-trimmed; state is the three
    characters after comma two, left-trimmed; both are NULL with fewer than
    two commas.  zip_code is the last five characters of the right-trimmed
    text, NULL when that is shorter.  Splitting by position means a unit
    between commas lands in the city and ZIP+4 yields its last five
    characters; reports depend on exactly this behaviour.
    """
    a = _col(address)
    c1, c2 = address_commas(a)
    return address_from(a, c1, c2)


def detail_markers(d: Column) -> dict[str, Column]:
    """1-based positions in a facts line of ' bd', ' ba', 'sqft' (any case) and the first space."""
    low = ascii_lower(d)
    return {
        "bd": F.instr(low, " bd"),
        "ba": F.instr(low, " ba"),
        "sq": F.instr(low, "sqft"),
        "space": F.instr(d, " "),
    }


def rooms_from(d: Column, m: dict[str, Column]) -> dict[str, Column]:
    """Bedrooms, bathrooms and sqft given the marker positions of :func:`detail_markers`."""
    p_bd, p_ba, p_sq, p_space = m["bd"], m["ba"], m["sq"], m["space"]
    first_word = d.substr(F.lit(1), p_space - 1)
    before_ba = d.substr(F.lit(1), p_ba - 1)
    bedrooms = F.when(
        (p_bd > 0) & first_word.rlike(_NUMERIC_WORD), lenient_int(first_word)
    ).when((p_ba > 0) & (F.instr(ascii_lower(before_ba), "studio") > 0), F.lit(0))

    bathrooms = F.when(p_ba > 1, lenient_int(d.substr(p_ba - 1, F.lit(1)))).when(
        p_ba == 1, lenient_int(F.lit(""))
    )

    after_ba = p_ba + 3
    area_text = F.replace(d.substr(after_ba, p_sq - after_ba), F.lit(","), F.lit(""))
    sqft = F.when(
        (p_ba > 0) & (p_sq > p_ba) & (locate_from("--", d, after_ba) == 0),
        lenient_int(area_text),
    )
    return {"bedrooms": bedrooms, "bathrooms": bathrooms, "sqft": sqft}


def parse_room_details(details: Column | str) -> dict[str, Column]:
    """Bedrooms, bathrooms and living area out of a facts line such as '3 bds2 ba1,500 sqft'.

    Markers ' bd', ' ba', 'sqft' and 'Studio' match in any case.

    bedrooms: when ' bd' occurs and the first space-separated word looks
    numeric, that word as a number; otherwise 0 when 'Studio' appears before
    the first ' ba'; otherwise NULL.
    bathrooms: the single character before the first ' ba' as a number, so
    '12 ba' gives 2 and '2.5 ba' gives 5; NULL without the marker.
    sqft: the text between the first ' ba' and the first 'sqft', commas
    removed; NULL when a marker is missing, 'sqft' comes first, or '--'
    appears anywhere after ' ba'.
    """
    d = _col(details)
    return rooms_from(d, detail_markers(d))


def parse_price(price: Column | str) -> Column:
    """Asking price text to int.

    NULL when the text contains '.' or '--' (so '$1.2M' and '$--' are
    discarded); otherwise '$', ',' and '+' are deleted, 'K' in any case
    becomes '000', and the rest converts with :func:`lenient_int`, so
    '$450K' is 450000 and a bare '$' is 0.
    """
    p = _col(price)
    rejected = (F.instr(p, ".") > 0) | (F.instr(p, "--") > 0)
    digits = p
    for mark in ("$", ",", "+"):
        digits = F.replace(digits, F.lit(mark), F.lit(""))
    for k in ("K", "k"):
        digits = F.replace(digits, F.lit(k), F.lit("000"))
    return F.when(~rejected, lenient_int(digits))


def key_text(c: Column | str) -> Column:
    """Matching key of a state or city name: lower-cased and right-trimmed."""
    return F.lower(F.rtrim(_col(c)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from one timestamp without time zone to another, whatever the session's time zone."""
    gap = _col(end) - _col(start)
    seconds = F.date_part(F.lit("DAY"), gap) * 86400 + F.date_part(F.lit("HOUR"), gap) * 3600 + F.date_part(F.lit("MINUTE"), gap) * 60
    return seconds.cast("bigint") * 1_000_000 + (F.date_part(F.lit("SECOND"), gap) * 1_000_000).cast("bigint")
