"""Grading constants and configurable thresholds."""

from dataclasses import dataclass

# Quality grades from best to worst. Grades compare as strings, so a greater grade is a worse one.
LETTER_GRADES = ("A", "B", "C", "E")
USABLE_GRADES = ("A", "B")
POOR_GRADES = ("C", "E")

# The group grade for conflicting quality control, and the final grade that requires manual review.
MIXED = "Mixed"
NEEDS_REVIEW = "Anom"

# The status of results whose grade is finalized.
SETTLED_STATUS = "Final"

# The default characteristic ids that are published as columns for analysts.
PUBLISHED_CHARACTERISTICS = (
    *"t do ph sc tb dos at q dep sal clr orp stg".split(),
    *"ec tc ent tp op no3 nh3 orn tn tss tds bod chl alk hrd cl so4 toc cu zn pb hg cyn".split(),
)

# Maps each anomaly code to the screening flag types that it covers.
ANOMALY_CODES = {
    "ambient_99": ("Highest99%AmbientValues", "Lowest1%AmbientValues"),
    "ambient_95": ("Highest95%AmbientValues", "Lowest5%AmbientValues"),
    "submit_95": ("Highest95%SubmValues", "Lowest5%SubmValues"),
    "submit_90": ("Highest90%SubmValues", "Lowest10%SubmValues"),
    "station_95": ("Highest95%SubmStnValues", "Lowest5%SubmStnValues"),
    "outofrange": ("OutOfRange", "OverUpRange"),
    "BelowLOQ": ("BelowLOQ",),
    "ViolateWQS": ("ViolatesWQStandard", "ViolatesLessProtectiveWQStandard"),
}

# Maps each count column of the review table to the anomaly code that it counts.
ANOMALY_COUNTS = {
    "anom_sub_95": "submit_95",
    "anom_amb_99": "ambient_99",
    "anom_amb_95": "ambient_95",
    "anom_wqs": "ViolateWQS",
    "anom_below_loq": "BelowLOQ",
}


@dataclass(frozen=True)
class GradingRules:
    """Configuration of a grading run. All strings are matched exactly.

    Attributes:
        status: Results with this status are graded.
        ungrouped_id: The placeholder group id shared by all results without a group.
        routine_types: Activity types of routine samples; any other type is quality control.
        duplicate_types: The quality-control types that duplicate a routine sample.
        min_duplicate_percent: The number of duplicates a cell needs per 100 other samples.
        fallback_duplicates: A cell without usable quality control is graded B instead of E only
            if its submission has more duplicates than this, all graded A or B.
        fallback_share_a: The minimum share of A grades the submission needs for that fallback.
        chronological: Order duplicates by sampling time instead of by activity id.
        applicability_delay_seconds: How long after its sampling time a duplicate's grade takes
            effect when it is no worse than either neighbour.
    """

    status: str = "Preliminary"
    ungrouped_id: str = "XXXX"
    routine_types: tuple[str, ...] = ("FM", "FMC", "FMDL", "LSR")
    duplicate_types: tuple[str, ...] = ("QFQMR", "QLQD")
    min_duplicate_percent: int = 10
    fallback_duplicates: int = 5
    fallback_share_a: float = 0.9
    chronological: bool = False
    applicability_delay_seconds: int = 100

    def __post_init__(self) -> None:
        if not 0 <= self.min_duplicate_percent <= 100:
            raise ValueError("min_duplicate_percent must lie between 0 and 100")
        if not 0 < self.fallback_share_a <= 1:
            raise ValueError("fallback_share_a must be above 0 and at most 1")
        if set(self.routine_types) & set(self.duplicate_types):
            raise ValueError("an activity type cannot be both routine and a duplicate")


DEFAULT_RULES = GradingRules()
