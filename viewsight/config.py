"""Business rules of the customer analytics: content taxonomy, engagement tiers, periods.

Everything the jobs treat as a domain constant lives here, so a team can change the
taxonomy or the comparison months without touching query code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ContentType:
    """One content type: its label, the app names that map to it, its taste tag and
    the name of its column in the usage matrix."""

    label: str
    apps: tuple[str, ...]
    tag: str
    column: str


# The five content types, listed in code-point order of their labels, which is also the
# order of tags inside a taste string and the tie-break order of favourites.
# App names match exactly and case-sensitively; anything else is ERROR_TYPE.
CONTENT_TYPES: tuple[ContentType, ...] = (
    ContentType("Giải_Trí", ("RELAX",), "G.Trí", "dur_entertainment"),
    ContentType("Phim_Truyện", ("VOD_RES", "FIMS", "BHD", "DANET"), "P.Truyện", "dur_movie"),
    ContentType("Thiếu_Nhi", ("CHILD",), "T.Nhi", "dur_kids"),
    ContentType("Thể_Thao", ("SPORT",), "T.Thao", "dur_sport"),
    ContentType("Truyền_Hình", ("CHANNEL", "DSHD", "KPLUS", "KPlus"), "T.Hình", "dur_tv"),
)

ERROR_TYPE = "Error"

# Contract code of boxes that are not bound to a contract.
PLACEHOLDER_CONTRACT = "0"

# Genre given to a searched keyword the dictionary does not know, and to a missing month.
OTHER_GENRE = "Other"

# Labels of the period-over-period comparison.
CHANGED = "Changed"
UNCHANGED = "Unchanged"


@dataclass(frozen=True)
class TierRules:
    """Engagement tier from usage band and active days.

    A 'lower' band is 'low' up to ``lower_max_days`` days and 'medium' above; a 'middle'
    or 'upper' band is 'medium' up to ``other_max_days`` days and 'high' above. A NULL
    band or NULL day count gives a NULL tier.
    """

    lower_max_days: int = 15
    other_max_days: int = 10


@dataclass(frozen=True)
class Period:
    """A named, inclusive range of event dates."""

    name: str
    start: dt.date
    end: dt.date


@dataclass(frozen=True)
class AnalysisConfig:
    """Everything one monthly run needs besides its input paths."""

    content_types: tuple[ContentType, ...] = CONTENT_TYPES
    tiers: TierRules = field(default_factory=TierRules)
    # Viewing month, by log_date.
    viewing_month: Period = Period("2024-04", dt.date(2024, 4, 1), dt.date(2024, 4, 30))
    # The two search months compared, by event date.
    periods: tuple[Period, Period] = (
        Period("p1", dt.date(2024, 6, 1), dt.date(2024, 6, 30)),
        Period("p2", dt.date(2024, 7, 1), dt.date(2024, 7, 31)),
    )
    # Size of the trending lists.
    top_k: int = 10

    @property
    def app_names(self) -> tuple[str, ...]:
        return tuple(a for t in self.content_types for a in t.apps)

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(t.label for t in self.content_types)

    @property
    def matrix_columns(self) -> tuple[str, ...]:
        return tuple(t.column for t in self.content_types)


DEFAULT = AnalysisConfig()
