"""Exact arithmetic on counts and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_MONEY_TYPE = "decimal(22,2)"
ORDER_MONEY_TYPE = "decimal(20,2)"
REPORT_MONEY_TYPE = "decimal(32,2)"


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide integers by a positive divisor without converting to double."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def mul_divmod(
    amount: Column, numerator: Column, denominator: Column
) -> tuple[Column, Column]:
    """Return the quotient and remainder of ``amount * numerator / denominator``.

    Inputs must be non-negative integers. Decimal division is many times slower, so it is only used
    as a fallback for rows that overflow 64 bits.
    """
    bigint_args = F.try_multiply(
        amount, numerator.try_cast("bigint")
    ), denominator.try_cast("bigint")
    decimal_args = amount * numerator, denominator
    return (
        F.coalesce(
            F.call_function("div", *bigint_args), F.call_function("div", *decimal_args)
        ),
        F.coalesce(F.pmod(*bigint_args), F.pmod(*decimal_args)),
    )


def coalesce_zero(value: Column | str, data_type: str = "bigint") -> Column:
    """Replace null with zero and cast to ``data_type``."""
    return F.coalesce(value, F.lit(0)).cast(data_type)


def money_sum(amount: Column | str, data_type: str = REPORT_MONEY_TYPE) -> Column:
    """Aggregate amounts into an exact sum, returning zero if there are none."""
    return coalesce_zero(F.sum(amount), data_type)


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles, since decimal division would keep only six decimal places."""
    return F.col(numerator).cast("double") / F.col(denominator).cast("double")
