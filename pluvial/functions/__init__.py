"""Column builders shared by the operators."""

from pluvial.functions.numeric import (
    exact_mean,
    exact_sum,
    half_up_mean,
    half_up_round,
    round2,
)
from pluvial.functions.weather import (
    feels_like_category,
    is_rainy,
    marketing_score,
)
