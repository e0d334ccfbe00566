"""Amount, side and currency expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from saldo.schemas import MONEY

# Account sides as stored in char_type: Cyrillic А (U+0410, asset) and
# Cyrillic П (U+041F, liability).  The Latin letter A is not an asset mark.
ASSET = "А"
LIABILITY = "П"

# Numeric currency codes that both denote the rouble.
ROUBLE_CODES = ("810", "643")


def money(c: Column) -> Column:
    """Cast to the mart measure type DECIMAL(38,6)."""
    return c.cast(MONEY)


def side_sign(side: Column, asset: str = ASSET, liability: str = LIABILITY) -> Column:
    """+1 for asset accounts, -1 for liability accounts, NULL for any other side."""
    return F.when(side == F.lit(asset), F.lit(1)).when(side == F.lit(liability), F.lit(-1))


def signed_movement(side: Column, debit: Column, credit: Column,
                    asset: str = ASSET, liability: str = LIABILITY) -> Column:
    """Debit minus credit for assets, credit minus debit for liabilities, else NULL."""
    return (
        F.when(side == F.lit(asset), debit - credit)
        .when(side == F.lit(liability), credit - debit)
    )


def currency_class(code: Column, local_codes: tuple[str, ...] = ROUBLE_CODES) -> Column:
    """'rub' for a rouble code, 'val' for any other non-NULL code, NULL for NULL.

    Codes compare as text, so '036' is foreign and ' 810' is not a rouble code.
    """
    return F.when(code.isin(*local_codes), F.lit("rub")).when(code.isNotNull(), F.lit("val"))


def is_local(code: Column, local_codes: tuple[str, ...] = ROUBLE_CODES) -> Column:
    return code.isin(*local_codes)


def is_foreign(code: Column, local_codes: tuple[str, ...] = ROUBLE_CODES) -> Column:
    """True for a non-NULL code outside the rouble codes; NULL codes are neither."""
    return ~code.isin(*local_codes)


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def bucket_sum(value: Column, condition: Column) -> Column:
    """Sum of ``value`` over rows meeting ``condition``; other rows add 0.

    The result is NULL only when every row is in the bucket with a NULL value.
    """
    return F.sum(F.when(condition, value).otherwise(F.lit(0)))
