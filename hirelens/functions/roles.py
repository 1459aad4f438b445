"""Rule-based role family from a job title."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered title rules: the first rule with a phrase found in the lower-cased
# title decides.  "bi " keeps its trailing space, so it also fires inside a
# word ("Nairobi Sales") but not at the end of a title ("... Power BI").
ROLE_RULES = (
    ("data_engineer", ("data engineer",)),
    ("data_analyst", ("data analyst", "business analyst")),
    ("data_scientist", ("data scientist",)),
    ("ml_engineer", ("machine learning",)),
    ("bi", ("bi ", "business intelligence")),
)
DEFAULT_ROLE = "other"


def role_family(title: Column, rules=ROLE_RULES, default: str = DEFAULT_ROLE) -> Column:
    """First matching rule's role for a cleaned title, else ``default``."""
    lowered = F.lower(title)
    expr = None
    for role, phrases in rules:
        cond = None
        for phrase in phrases:
            hit = lowered.contains(phrase)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(role)) if expr is None else expr.when(cond, F.lit(role))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
