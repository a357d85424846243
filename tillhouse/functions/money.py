"""Tax and shipping tariffs, in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.common import to_column, translate
from tillhouse.schema import MONEY
from tillhouse.settings import Pricing


def tax_on(subtotal: Column | str, pricing: Pricing) -> Column:
    """Compute the tax on `subtotal`, rounded half away from zero to cents."""
    return F.round(to_column(subtotal) * F.lit(pricing.tax_rate), 2)


def shipping_tariff(province_id: str, pricing: Pricing) -> Column:
    """Return the shipping fee for a province, or null if the province is null."""
    tariff = translate(province_id, pricing.tariffs, pricing.default_tariff)
    return F.when(F.col(province_id).isNotNull(), tariff).cast(MONEY)


def exceeds_tolerance(
    actual: Column | str, expected: Column | str, pricing: Pricing
) -> Column:
    return F.abs(to_column(actual) - to_column(expected)) > F.lit(pricing.tolerance)
