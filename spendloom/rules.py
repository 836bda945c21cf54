"""Business constants that define which spend is in scope and how it is classified."""

import json
from dataclasses import asdict, dataclass
from decimal import Decimal


@dataclass(frozen=True)
class BusinessRules:
    """Codes, labels and limits of the purchasing organisation. Override any of them by keyword."""

    # Spend that is out of scope.
    excluded_valuation_classes: tuple[int, ...] = (7800, 7900, 5008)
    excluded_nis_lines: tuple[str, ...] = (
        "Compensation Business Delivery",
        "Compensation Business Enablement",
    )

    # Corrections to the income statement category (the NIS line).
    materials_valuation_class: int = 3021
    materials_nis_line: str = "Materials and Supplies"
    nis_line_renames: tuple[tuple[str, str], ...] = (
        ("Lease and Rent Total", "Lease and Rent"),
    )

    # Simple lines recognise cost on receipt only.
    simple_vendor_category: str = "GLD"
    simple_account_categories: tuple[str, ...] = ("K", "P", "S", "V")

    # Status values in the order export.
    closed_status: str = "CLOSED PO"
    approval_blocked_status: str = "Blocked"
    gts_blocked_phrase: str = "GTS Blocked"

    # Orders raised by a team use the team's name as their requester.
    fmt_vendor_category: str = "OPS"
    fmt_requester: str = "FMT"
    stock_pr_pattern: str = "4[0-9]{9}"
    stock_requester: str = "M&S Prime"

    # Capital expenditure is identified by its work breakdown structure (WBS) prefix.
    capex_wbs_prefix: str = "C."

    # Reservations that stay within one of these business lines are internal transfers.
    internal_business_lines: tuple[str, ...] = ("WCM", "WCF", "WCD")
    internal_without_cost_center: bool = True

    # Exposure ageing buckets as (inclusive upper bound in days, label), then the overflow label.
    age_buckets: tuple[tuple[int, str], ...] = (
        (30, "<1 month"),
        (90, "1-3 months"),
        (180, "3-6 months"),
        (365, "6-12 months"),
    )
    oldest_bucket: str = ">1 year"

    # Fraction of a mapped amount treated as spent when it cannot be derived from the line.
    fallback_share: Decimal = Decimal("0.6")

    # A longer period on an amortised mapping is treated as a data entry error.
    max_amortisation_months: int = 120

    @classmethod
    def from_json(cls, text: str) -> "BusinessRules":
        """Build rules from the defaults, overridden by the fields of a JSON object."""

        def lists_to_tuples(value):
            return (
                tuple(map(lists_to_tuples, value)) if isinstance(value, list) else value
            )

        overrides = json.loads(text, parse_float=Decimal)
        return cls(
            **{name: lists_to_tuples(value) for name, value in overrides.items()}
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=float)

    @property
    def bucket_labels(self) -> tuple[str, ...]:
        """All ageing bucket labels, in ascending order of age."""
        return (*(label for _, label in self.age_buckets), self.oldest_bucket)


DEFAULT_RULES = BusinessRules()
