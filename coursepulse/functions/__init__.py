"""Column expressions: native Spark functions only, so they stay in codegen."""

from coursepulse.functions.text import strip_ws, none_if_null, clean_category
from coursepulse.functions.encode import (ordinal_position, outcome_ordinal,
                                          outcome_binary, lookup, day_block, day_flag,
                                          flagged_days)

__all__ = ["strip_ws", "none_if_null", "clean_category", "ordinal_position",
           "outcome_ordinal", "outcome_binary", "lookup", "day_block", "day_flag", "flagged_days"]
