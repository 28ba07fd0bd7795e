"""Money arithmetic that is exact to the cent.

Amounts are represented as whole cents in doubles. This is exact up to 2^53 cents, beyond which a
double result loses cent precision anyway. It is also much cheaper than decimals and cannot overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.numbers import as_column, finite


def interest_due(
    principal: Column | str = "total_loan",
    years: Column | str = "year_of_loan",
    payment: Column | str = "monthly_payment",
) -> Column:
    """Compute total instalments minus principal, rounded to cents (half away from zero).

    Returns null if any input is null, NaN or infinite. Uses floating-point arithmetic, falling back
    to decimal for the few results that are close to a half-cent tie.
    """
    principal = as_column(principal)
    years = as_column(years)
    payment = as_column(payment)
    cents = (years.cast("double") * payment * 12 - principal) * 100
    rounded_cents = F.rint(cents)
    total_paid = (
        years.try_cast("decimal(13,8)") * payment.try_cast("decimal(21,10)") * 12
    )
    exact_interest = F.round(total_paid - principal.try_cast("decimal(34,18)"), 2).cast(
        "double"
    )
    is_near_tie = F.abs(cents - rounded_cents).between(0.499, 0.5)
    # Adding zero normalizes -0.0 to 0.0.
    return F.coalesce(
        F.when(is_near_tie, exact_interest), finite(rounded_cents) / 100 + 0.0
    )


def annuity(
    principal: Column | str = "total_loan",
    years: Column | str = "year_of_loan",
    rate_pct: Column | str = "interest",
) -> Column:
    """Compute the monthly instalment, rounded to cents, that amortizes the principal at an annual rate in percent.

    Returns null if any input is null, NaN or infinite, the term is not positive or the rate is negative.
    """
    months = as_column(years).cast("double") * 12
    rate = finite(rate_pct) / 1200
    payment_factor = F.when(rate == 0, 1 / months).when(
        rate > 0, rate / -F.expm1(-months * F.log1p(rate))
    )
    return F.when(
        months > 0, finite(F.rint(as_column(principal) * payment_factor * 100)) / 100
    )


def money_sum(amount: Column | str) -> Column:
    """Aggregate amounts into a sum without accumulating floating-point error. Fractional cents are preserved."""
    amount = as_column(amount)
    cents = F.rint(amount * 100)
    return F.sum(cents) / 100 + F.sum(amount - cents / 100)
