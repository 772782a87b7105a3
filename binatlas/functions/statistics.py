"""Distribution functions that Spark SQL lacks."""

import math
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, least, lit, try_divide, when

# Hart's (1968) rational approximation of the normal tail, highest power first.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
# At or above this threshold, Laplace's continued fraction is more accurate than Hart's formula.
_FAR_TAIL_THRESHOLD = 6.0


def two_sided_normal_p(z: Column) -> Column:
    """Return the two-sided p-value of `z` under the standard normal distribution."""
    x = F.abs(z)
    near_tail = _evaluate_polynomial(_TAIL_NUMERATOR, x) / _evaluate_polynomial(
        _TAIL_DENOMINATOR, x
    )
    continued_fraction = reduce(
        lambda acc, k: x + try_divide(lit(k), acc), range(10, 0, -1), x
    )
    far_tail = try_divide(lit(1 / math.sqrt(2 * math.pi)), continued_fraction)
    return least(
        2
        * exp(-x * x / 2)
        * when(x < _FAR_TAIL_THRESHOLD, near_tail).otherwise(far_tail),
        lit(1.0),
    )


def _evaluate_polynomial(coefficients: tuple[float, ...], x: Column) -> Column:
    return reduce(lambda acc, coefficient: acc * x + coefficient, coefficients)
