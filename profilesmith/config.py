"""Names shared by every job: attributes, dimensions, horizons and delimiters."""

from __future__ import annotations

# The 16 user attributes of the profile snapshot, in input order.
ATTRIBUTES: tuple[str, ...] = (
    "age",
    "gender",
    "user_education",
    "user_profession",
    "purchasing_power",
    "marriage_status",
    "has_child",
    "children_birth",
    "child_age_range",
    "child_gender_ad",
    "pet_owner",
    "car_owners",
    "user_category_preference",
    "family_owners",
    "promotions_sensitive_level",
    "user_average_order_amount_in_6_months",
)

# Audience profile output columns, in published order, with the attribute each summarises.
HISTOGRAM_COLUMNS: tuple[tuple[str, str], ...] = (
    ("age_count_map", "age"),
    ("gender_count_map", "gender"),
    ("edu_count_map", "user_education"),
    ("job_count_map", "user_profession"),
    ("buy_count_map", "purchasing_power"),
    ("hy_count_map", "marriage_status"),
    ("has_count_map", "has_child"),
    ("hn_count_map", "child_age_range"),
    ("yn_count_map", "children_birth"),
    ("cgender_count_map", "child_gender_ad"),
    ("pet_count_map", "pet_owner"),
    ("car_count_map", "car_owners"),
    ("kind_count_map", "user_category_preference"),
    ("house_count_map", "family_owners"),
    ("sensitive_count_map", "promotions_sensitive_level"),
    ("pay_count_map", "user_average_order_amount_in_6_months"),
)

# Spend attribute, read as a decimal amount by the quantile report.
SPEND_ATTRIBUTE = "user_average_order_amount_in_6_months"

# Fields of one interest log line, in file order.
LINE_FIELDS: tuple[str, ...] = (
    "device_id",
    "user_pin",
    "brand_id",
    "cid1",
    "cid2",
    "cid3",
    "blc",
    "product",
    "search_word",
)

# The seven tag-list dimensions, in file order.
DIMENSIONS: tuple[str, ...] = LINE_FIELDS[2:]

# Dimension order of the published interest profile.
PROFILE_DIMENSIONS: tuple[str, ...] = (
    "cid1",
    "cid2",
    "cid3",
    "product",
    "blc",
    "brand_id",
    "search_word",
)

# Trailing horizons: name -> lookback in days. A lookback of n covers n + 1 days ending at D.
HORIZONS: tuple[tuple[str, int], ...] = (("long", 365), ("mid", 90), ("short", 30))
LONGEST_LOOKBACK = max(n for _, n in HORIZONS)

# Marker stored in every column of a horizon in which the user has no log line.
ABSENT_MARKER = "-1"

# Days after which the interest profile partition of D - n is expired.
RETENTION_DAYS = 7

# Hours after the start of a log day after which a file counts as late.
LATE_AFTER_HOURS = 48
