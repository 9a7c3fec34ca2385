"""Drug-likeness rules over descriptor columns. All limits are inclusive."""

from ligandry.functions.sql import finite_or_null

# Upper limits for Lipinski's rule of five, Veber's rule and lead-likeness.
LIPINSKI_LIMITS = {"molwt": 500, "logp": 5, "numhdonors": 5, "numhacceptors": 10}
VEBER_LIMITS = {"numrotatablebonds": 10, "tpsa": 140}
LEAD_LIKE_LIMITS = {
    "molwt": 350,
    "logp": 3.5,
    "numrotatablebonds": 7,
    "numhdonors": 3,
    "numhacceptors": 6,
    "tpsa": 90,
}
MAX_LIPINSKI_VIOLATIONS = 1

# Maps each rule's user-facing name to its flag column.
CRITERIA = {
    "lipinski": "drug_like",
    "veber": "veber_compliant",
    "lead_like": "lead_like",
}


def _within_limits(limits: dict) -> str:
    """Build a predicate: false if any value exceeds its limit, else null if any is missing."""
    return " AND ".join(
        f"{finite_or_null(name)} <= {limit}" for name, limit in limits.items()
    )


_LIPINSKI_VIOLATIONS_SQL = " + ".join(
    f"int({finite_or_null(n)} > {limit})" for n, limit in LIPINSKI_LIMITS.items()
)

# Maps each rule column to its SQL expression and the descriptors it depends on.
RULE_COLUMNS = {
    "lipinski_violations": (_LIPINSKI_VIOLATIONS_SQL, tuple(LIPINSKI_LIMITS)),
    "drug_like": (
        f"{_LIPINSKI_VIOLATIONS_SQL} <= {MAX_LIPINSKI_VIOLATIONS}",
        tuple(LIPINSKI_LIMITS),
    ),
    "veber_compliant": (_within_limits(VEBER_LIMITS), tuple(VEBER_LIMITS)),
    "lead_like": (_within_limits(LEAD_LIKE_LIMITS), tuple(LEAD_LIKE_LIMITS)),
}


def get_flag_column(criteria: str) -> str:
    if criteria not in CRITERIA:
        raise ValueError(f"Unknown criteria {criteria!r}; choose from {list(CRITERIA)}")
    return CRITERIA[criteria]


def drug_class(drug_like: str) -> str:
    return f"IF({drug_like}, 'Drug-like', 'Not Drug-like')"
