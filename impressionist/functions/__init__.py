"""Column -> Column encoders for impression features."""

from impressionist.functions.encoders import (
    ad_type_code,
    daypart_code,
    exchange_code,
    fill_missing_text,
    hour_of_day,
    interest_flag_columns,
    interest_tokens,
    label_code,
    media_code,
    orientation_code,
    os_code,
    placement_code,
    predicted_click,
    size_category,
    size_text,
    substring_rules,
    usable_double,
)

__all__ = [
    "ad_type_code",
    "daypart_code",
    "exchange_code",
    "fill_missing_text",
    "hour_of_day",
    "interest_flag_columns",
    "interest_tokens",
    "label_code",
    "media_code",
    "orientation_code",
    "os_code",
    "placement_code",
    "predicted_click",
    "size_category",
    "size_text",
    "substring_rules",
    "usable_double",
]
