"""Declarative data quality rules: add or remove a rule, or change its severity, without editing the validation code."""

from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

Severity = Literal["block", "flag"]
BLOCK: Severity = "block"
FLAG: Severity = "flag"

DUPLICATE_LINE = "duplicate_order_product_in_file"
REVENUE_MISMATCH = "revenue_mismatch_qty_x_price"
# This check depends on which lines pass all other rules, so validation appends its code last.
SEEN_PREVIOUSLY = "duplicate_order_id_seen_previously"


@dataclass(frozen=True)
class Rule:
    """A data quality check on a single order line.

    Attributes:
        code: the failure reason or flag assigned to a line that violates the rule.
        severity: ``block`` routes the line to the dead-letter table; ``flag`` only marks it.
        broken_when: SQL predicate over the typed columns, ``is_repeat`` and ``today``. Null is not a violation.
        field: the source column responsible for the violation, if there is exactly one.
    """

    code: str
    severity: Severity
    broken_when: str
    field: str | None = None


# Multiplying maximum-precision decimals reduces the scale to six. Typical values fit narrower types, where the product
# is exact. Otherwise, multiply the integer and fractional parts separately; if that also overflows, the difference is
# far above one cent.
_REVENUE_GAP = """coalesce(
    try_cast(revenue AS decimal(28,9)) - try_cast(unit_price AS decimal(18,9)) * try_cast(quantity AS decimal(9,0)),
    try_cast(try_subtract(floor(revenue), try_multiply(floor(unit_price), quantity)) AS decimal(25,0))
        + pmod(revenue, 1) - pmod(unit_price, 1) * quantity,
    1)"""

# Rule order determines the order of the codes reported for a line.
STANDARD_RULES = (
    Rule("missing_order_id", BLOCK, "coalesce(order_id, '') = ''", "order_id"),
    Rule("invalid_or_missing_order_date", BLOCK, "order_date IS NULL", "order_date"),
    Rule("invalid_quantity", BLOCK, "(quantity > 0) IS NOT TRUE", "quantity"),
    Rule("invalid_unit_price", BLOCK, "(unit_price >= 0) IS NOT TRUE", "unit_price"),
    Rule("invalid_revenue", BLOCK, "(revenue >= 0) IS NOT TRUE", "revenue"),
    Rule("missing_store_name", BLOCK, "coalesce(store_name, '') = ''", "store_name"),
    Rule(
        "missing_product_name", BLOCK, "coalesce(product_name, '') = ''", "product_name"
    ),
    Rule(DUPLICATE_LINE, BLOCK, "is_repeat"),
    Rule(
        REVENUE_MISMATCH,
        FLAG,
        f"quantity IS NOT NULL AND unit_price IS NOT NULL AND revenue IS NOT NULL AND abs({_REVENUE_GAP}) > 0.01",
    ),
    Rule(
        "invalid_email_format",
        FLAG,
        r"(customer_email RLIKE r'\A[^@\s]+@[^@\s]+\.[^@\s]+\z') IS NOT TRUE",
    ),
    Rule("non_standard_state_code", FLAG, "length(shipping_state) <> 2"),
    Rule("invalid_zip_format", FLAG, r"shipping_zip NOT RLIKE r'\A\d{5}(-\d{4})?\z'"),
    Rule("future_dated_order", FLAG, "order_date > today"),
)


@dataclass(frozen=True)
class Policy:
    """The active rules, and whether duplicate detection uses the ``raw`` or ``cleaned`` product name."""

    rules: tuple[Rule, ...] = STANDARD_RULES
    duplicate_key: Literal["raw", "cleaned"] = "raw"

    def __post_init__(self):
        if self.duplicate_key not in ("raw", "cleaned"):
            raise ValueError(
                f"duplicate_key must be 'raw' or 'cleaned', not {self.duplicate_key!r}"
            )
        if invalid_rules := [
            rule.code for rule in self.rules if rule.severity not in (BLOCK, FLAG)
        ]:
            raise ValueError(
                f"Severity must be '{BLOCK}' or '{FLAG}' in: {invalid_rules}"
            )

    def regraded(self, severities: dict[str, Severity]) -> "Policy":
        """Return a copy of this policy with the severities of the given rules overridden."""
        if unknown_codes := severities.keys() - {rule.code for rule in self.rules}:
            raise ValueError(f"No such rules: {sorted(unknown_codes)}")
        rules = tuple(
            replace(rule, severity=severities.get(rule.code, rule.severity))
            for rule in self.rules
        )
        return replace(self, rules=rules)

    def codes(self, severity: Severity) -> list[str]:
        """Return all codes that validation can emit for the given severity."""
        rule_codes = [rule.code for rule in self.rules if rule.severity == severity]
        return [*rule_codes, SEEN_PREVIOUSLY] if severity == BLOCK else rule_codes

    def broken(self, severity: Severity) -> Column:
        """Return an array of a typed line's violated rule codes at this severity; empty, never null, if all pass."""
        matching_rules = (rule for rule in self.rules if rule.severity == severity)
        violations = F.array(
            *(F.when(F.expr(rule.broken_when), rule.code) for rule in matching_rules)
        )
        return F.array_compact(violations.cast("array<string>"))


STANDARD_POLICY = Policy()
