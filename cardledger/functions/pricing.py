"""Listing-price policies as Spark column expressions.

A policy turns a listing's market price, lowest competing price and stock depth into the
price the store lists it at. All arithmetic is on decimals and the result is rounded half
to even to whole cents, so the same inputs give the same cents on every executor.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardledger.functions.parsing import MONEY, ROUNDED_MONEY


def _dec(value: str | Decimal) -> Column:
    return F.lit(Decimal(str(value)))


@dataclass(frozen=True)
class PricePolicy:
    """Constants of one pricing rule.

    price = max(base + markup - per_unit_discount * qty, floor), rounded to cents, where base
    is the greater of the market and low prices. ``missing_base`` applies when the rule in
    ``missing_rule`` finds the inputs incomplete: 'both' means only when both prices are
    NULL (a single known price is used on its own), 'either' means as soon as one is NULL.
    ``uplift`` optionally raises the base before the markup: each tier is
    (threshold, multiplier, addend) and the last tier whose threshold the base reaches wins.
    """

    markup: Decimal = Decimal("0.06")
    per_unit_discount: Decimal = Decimal("0.01")
    floor: Decimal = Decimal("0.01")
    missing_base: Decimal = Decimal("100")
    missing_rule: str = "both"
    uplift: tuple[tuple[Decimal, Decimal, Decimal], ...] = field(default_factory=tuple)


# The live policy: 6 cents over the higher price, one cent off per unit in stock, 1 cent floor.
LIVE_POLICY = PricePolicy()

# The older test policy: 5 cents over the higher price, no stock discount, 3 cent floor,
# and the 100 fallback as soon as either price is missing.
TEST_POLICY = PricePolicy(
    markup=Decimal("0.05"),
    per_unit_discount=Decimal("0"),
    floor=Decimal("0.03"),
    missing_rule="either",
)

# The direct channel: a base under 3 is doubled, a base of 3 or more gets 1.27 added,
# then the live markup and stock discount apply.
DIRECT_POLICY = PricePolicy(
    uplift=(
        (Decimal("0"), Decimal("2"), Decimal("0")),
        (Decimal("3"), Decimal("1"), Decimal("1.27")),
    ),
)


def base_price(market: Column, low: Column, policy: PricePolicy = LIVE_POLICY) -> Column:
    """The greater of market and low price under the policy's rule for missing prices."""
    fallback = _dec(policy.missing_base)
    if policy.missing_rule == "either":
        return F.when(market.isNull() | low.isNull(), fallback).otherwise(F.greatest(market, low))
    # greatest() skips NULLs, so one known price is used on its own.
    return F.coalesce(F.greatest(market, low), fallback)


def _apply_uplift(base: Column, policy: PricePolicy) -> Column:
    if not policy.uplift:
        return base
    expr = None
    for threshold, multiplier, addend in sorted(policy.uplift, key=lambda t: t[0]):
        raised = base * _dec(multiplier) + _dec(addend)
        expr = raised if expr is None else F.when(base >= _dec(threshold), raised).otherwise(expr)
    return expr


def listing_price(
    market: Column, low: Column, qty: Column, policy: PricePolicy = LIVE_POLICY
) -> Column:
    """Listing price rounded half to even to cents, as decimal(18,2)."""
    base = _apply_uplift(base_price(market, low, policy), policy)
    raw = base + _dec(policy.markup) - _dec(policy.per_unit_discount) * F.coalesce(qty, F.lit(0))
    return F.bround(F.greatest(raw, _dec(policy.floor)), 2).cast(ROUNDED_MONEY)


def floor_price(market: Column, floor: str | Decimal = "0.10") -> Column:
    """Market price, but never under the floor; a missing market price gives the floor."""
    return F.coalesce(F.greatest(market, _dec(floor)), _dec(floor)).cast(MONEY)
