"""Column encoders: each takes raw Columns and returns a coded Column.

All encoders are built-in Spark expressions, so they run inside whole-stage code generation
and never leave the JVM. Rules apply in the order written and the first match wins. Matching
follows the original job: substring tests on lower-cased text for placement and OS, and
case-sensitive substring tests on ids for exchange and media.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from impressionist import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def substring_rules(c: Column | str, rules: Sequence[tuple[str, int]], default: int) -> Column:
    """First rule whose text occurs in ``c`` gives its code; no match or NULL gives ``default``."""
    c = _col(c)
    out = None
    for text, code in rules:
        cond = c.contains(text)
        out = F.when(cond, F.lit(code)) if out is None else out.when(cond, F.lit(code))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def placement_code(c: Column | str = "appOrSite") -> Column:
    """Placement text to code: contains ``app`` 1, else ``site`` 2, else 3 (also NULL), ignoring case."""
    return substring_rules(F.lower(_col(c)), [("app", 1), ("site", 2)], 3)


def os_code(c: Column | str = "os") -> Column:
    """OS text to code: android 1, ios 2, windows 3, rim 4, else 0, by substring ignoring case."""
    return substring_rules(
        F.lower(_col(c)), [("android", 1), ("ios", 2), ("windows", 3), ("rim", 4)], 0
    )


def id_code(c: Column | str, ids: Sequence[str] | Sequence[tuple[int, str]]) -> Column:
    """The smallest code whose id ``c`` contains (case-sensitive substring); else 0.

    ``ids`` is either ids in code order (codes 1, 2, ...) or (code, id) pairs.
    """
    pairs = [(k, i) for k, i in enumerate(ids, start=1)] if ids and isinstance(ids[0], str) else list(ids)
    return substring_rules(c, [(i, k) for k, i in sorted(pairs)], 0)


def exchange_code(c: Column | str = "exchange", ids: Sequence | None = None) -> Column:
    """Exchange text to the code of the first coded exchange id it contains; else 0."""
    return id_code(c, config.DEFAULT_EXCHANGE_IDS if ids is None else ids)


def media_code(c: Column | str = "media", ids: Sequence | None = None) -> Column:
    """Media text to the code of the first coded media id it contains; else 0."""
    return id_code(c, config.DEFAULT_MEDIA_IDS if ids is None else ids)


def ad_type_code(c: Column | str = "type") -> Column:
    """Ad type text: exactly ``CLICK`` gives 4, exactly ``0``..``3`` that number, anything else 5."""
    c = _col(c).cast("string")
    return (
        F.when(c == F.lit("CLICK"), F.lit(4))
        .when(c.isin("0", "1", "2", "3"), c.cast("int"))
        .otherwise(F.lit(5))
    )


def fill_missing_text(c: Column | str, text: str = config.MISSING_TEXT) -> Column:
    """NULL becomes ``text``; empty strings and white space stay as they are."""
    return F.coalesce(_col(c), F.lit(text))


def hour_of_day(c: Column | str = "timestamp", time_zone: str = "UTC") -> Column:
    """Hour of day of an epoch-second value in ``time_zone``.

    In UTC this is plain arithmetic on the seconds, so any bigint is accepted (values that
    look like milliseconds are still read as seconds). Other zones convert a zone-free
    timestamp, so the session's own time zone never enters the result.
    """
    c = _col(c)
    if time_zone.upper() in ("UTC", "Z", "GMT", "+00:00"):
        return F.floor(F.pmod(c, F.lit(86400)) / 3600).cast("int")
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    utc_wall = F.timestamp_add("SECOND", c, epoch)
    return F.hour(F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_wall))


def daypart_code(c: Column | str = "timestamp", time_zone: str = "UTC") -> Column:
    """Epoch seconds to a daypart: 20-23 h gives 1, 15-19 h 2, 10-14 h 3, 0-9 h 4; NULL gives 5."""
    h = hour_of_day(c, time_zone)
    return (
        F.when(h >= 20, F.lit(1))
        .when(h >= 15, F.lit(2))
        .when(h >= 10, F.lit(3))
        .when(h >= 0, F.lit(4))
        .otherwise(F.lit(5))
    )


# Pattern removed from interest text: the letters IAB, and a hyphen with the digits after it.
INTEREST_STRIP_PATTERN = "IAB|-[0-9]*"


def interest_tokens(c: Column | str = "interests", trim: bool = False) -> Column:
    """Interest text to bare category-number tokens.

    Deletes every ``IAB`` (upper case only) and every hyphen with the digits after it, turns
    NULL into ``UNKNOWN``, then splits on every comma, keeping empty tokens. Tokens are not
    trimmed or case-folded unless ``trim`` is set.
    """
    stripped = F.regexp_replace(_col(c), INTEREST_STRIP_PATTERN, "")
    tokens = F.split(F.coalesce(stripped, F.lit(config.UNKNOWN_INTERESTS)), ",", -1)
    if trim:
        tokens = F.transform(tokens, lambda t: F.trim(t))
    return tokens


def interest_flag_columns(tokens: Column | str = "interests") -> list[Column]:
    """``IAB1`` .. ``IAB26``: 1 where a token equals the category number's text, else 0."""
    tokens = _col(tokens)
    return [
        F.array_contains(tokens, F.lit(str(k))).cast("int").alias(f"IAB{k}")
        for k in range(1, config.INTEREST_CATEGORIES + 1)
    ]


def orientation_code(c: Column | str = "size", square_code: int = 0) -> Column:
    """Ad size to orientation: width > height gives 2, width < height 3, squares ``square_code``.

    Squares get 0 by default, the same as missing or incomplete sizes, as in the original
    rule (whose square test never fired). Elements after the second are ignored.
    """
    c = _col(c)
    w, h = F.get(c, 0), F.get(c, 1)
    return (
        F.when(w > h, F.lit(2))
        .when(w < h, F.lit(3))
        .when(w == h, F.lit(square_code))
        .otherwise(F.lit(0))
    )


def size_text(c: Column | str = "size") -> Column:
    """Ad size array to ``[w,h]`` text, skipping NULL elements; NULL or empty gives ``[]``."""
    c = _col(c)
    inner = F.coalesce(F.concat_ws(",", c.cast("array<string>")), F.lit(""))
    return F.concat(F.lit("["), inner, F.lit("]"))


def size_category(c: Column | str = "size") -> Column:
    """Ad size to ``WxH`` text such as ``320x50``; NULL array gives ``N/A``; incomplete gives NULL."""
    c = _col(c)
    w, h = F.get(c, 0).cast("string"), F.get(c, 1).cast("string")
    return F.when(c.isNull(), F.lit(config.MISSING_TEXT)).otherwise(F.concat(w, F.lit("x"), h))


def label_code(c: Column | str = "label") -> Column:
    """Click flag to class code: false gives 1.0 (no click); true or NULL gives 0.0 (click)."""
    return F.when(_col(c).cast("string") == F.lit("false"), F.lit(config.NO_CLICK)).otherwise(
        F.lit(config.CLICK)
    )


def predicted_click(c: Column | str = "prediction") -> Column:
    """Predicted class to the reported flag: class 0.0 is a click (true); anything else false."""
    return _col(c).eqNullSafe(F.lit(config.CLICK))


def usable_double(c: Column | str) -> Column:
    """The value as a double, with NaN turned into NULL so that means skip it."""
    c = _col(c).cast("double")
    return F.when(~F.isnan(c), c)
