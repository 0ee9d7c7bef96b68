"""Study configuration: the settings every operator reads instead of hard-coding them."""

from __future__ import annotations

from dataclasses import dataclass, field

# Failure texts of the monitoring protocol and the competing-risk flag each one
# sets. Both "Failed-Unknown" and "Unknown Outcome" mean an unknown cause.
FAILURE_FLAGS: tuple[tuple[str, str], ...] = (
    ("Failed-Predation", "p"),
    ("Failed-Abandoned", "a"),
    ("Failed-Weather", "w"),
    ("Failed-Flooded", "f"),
    ("Failed-Unknown", "u"),
    ("Unknown Outcome", "u"),
)

# Chick statuses that place a visit in the chick stage: the two live states
# followed by the six failure texts.
CHICK_STATUSES: tuple[str, ...] = (
    "Live Chicks",
    "Fledged",
    "Failed-Predation",
    "Failed-Abandoned",
    "Failed-Weather",
    "Failed-Flooded",
    "Failed-Unknown",
    "Unknown Outcome",
)

# Days a brood must be followed before it counts as fledged, per species
# (strictly more than this many days): piping plover 27, least tern 20.
FLEDGE_THRESHOLDS: tuple[tuple[str, int], ...] = (("PIPL", 27), ("LETE", 20))

# Outcome flags in output order: success, predation, abandoned, weather,
# flooded, unknown.
FLAGS: tuple[str, ...] = ("s", "p", "a", "w", "f", "u")
FAILURE_FLAG_LETTERS: tuple[str, ...] = ("p", "a", "w", "f", "u")

# Predator-management columns of the treatment panel.
TREATMENTS: tuple[str, ...] = ("exterior_fence", "entry_fence", "interior_fence", "lights")

# The history key of every engine table; the reader fills it from the nest code.
ENTITY = "entity_id"

# Season climate columns of the climate panel.
CLIMATE: tuple[str, ...] = ("ppt", "tmin", "tmean", "tmax", "dew", "vpdmin", "vpdmax")


@dataclass(frozen=True)
class StudySpec:
    """Everything that configures a preparation run.

    ``first_year`` is the first calendar year kept
    and ``fill_value`` the value given to covariates with no panel row.
    """

    first_year: int = 2010
    inside_prefix: str = "I-"
    chick_statuses: tuple[str, ...] = CHICK_STATUSES
    failure_flags: tuple[tuple[str, str], ...] = FAILURE_FLAGS
    success_status: str = "Fledged"
    thresholds: tuple[tuple[str, int], ...] = FLEDGE_THRESHOLDS
    treatments: tuple[str, ...] = TREATMENTS
    climate: tuple[str, ...] = CLIMATE
    fill_value: int = 0
    flags: tuple[str, ...] = field(default=FLAGS)


DEFAULT_SPEC = StudySpec()
