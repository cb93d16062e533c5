"""Column expressions: committee-code recoding, labels, casts, shares, medal words."""

from podium.functions.codes import CODE_MAP, RECODE_STEPS, recode, recode_exact, recode_substring
from podium.functions.expressions import (
    MEDAL_CHOICES,
    check_medal,
    concat_label,
    edition_label,
    medal_passes,
    medal_rank,
    medal_word,
    parse_height,
    parse_weight,
    percent_share,
    round_half_up,
    split_label,
)

__all__ = [
    "CODE_MAP", "MEDAL_CHOICES", "RECODE_STEPS", "check_medal", "concat_label",
    "edition_label", "medal_passes", "medal_rank", "medal_word", "parse_height",
    "parse_weight", "percent_share", "recode", "recode_exact", "recode_substring",
    "round_half_up", "split_label",
]
