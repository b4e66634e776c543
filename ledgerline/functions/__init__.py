"""Column expressions shared by the operators.

Everything here except ``prime_factors`` is a built-in Spark SQL expression,
so it runs inside the JVM and, apart from the higher-order array functions,
inside whole-stage code generation.
"""

from ledgerline.functions.brackets import with_bracket_profile
from ledgerline.functions.primes import prime_factors
from ledgerline.functions.sales import order_day, revenue
from ledgerline.functions.text import (
    ascii_digit_count,
    is_blank,
    non_space_length,
    token_count,
    tokens,
    words_of_length,
)

__all__ = [
    "ascii_digit_count",
    "is_blank",
    "non_space_length",
    "order_day",
    "prime_factors",
    "revenue",
    "token_count",
    "tokens",
    "with_bracket_profile",
    "words_of_length",
]
