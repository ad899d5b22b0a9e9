"""Column expressions of the betting model (all JVM-side, no Python UDFs)."""

from goalline.functions.columns import (
    apply_goal, backed_team, bet_gain, bet_key, bytes_to_long, epoch_ms,
    long_to_bytes, match_sides, ms_to_timestamp, score_result, score_text,
    utc_date, utc_date_of_ms, utf8_text,
)
