"""Configuration for which plays a load keeps and how it stores them."""

from dataclasses import dataclass
from datetime import timedelta
from typing import Literal

SESSION_GAP = timedelta(minutes=30)


@dataclass(frozen=True)
class LoadRules:
    """Rules for loading pages of recent plays into the star schema.

    Attributes:
        lookback: Maximum age of a play relative to its page's fetch time, inclusive.
        cap: Maximum number of plays the service returns per fetch. A page that keeps this many may be truncated.
        utc_offset: Play times are stored as wall-clock time at this offset. It is deliberately fixed: daylight
            saving time repeats an hour, so the timestamp would no longer be a unique key.
        artist_name_from: Whether an artist's name is taken from the album's credits or the track's.
        url_key: The key in ``external_urls`` that holds an artist's URL.
        disorder: Allowed lateness for live feed rows that land out of arrival order. Stateful streams retain state
            this much longer, and count rows that exceed it in the ``disordered_rows`` table.
    """

    lookback: timedelta = timedelta(hours=24)
    cap: int = 50
    utc_offset: timedelta = timedelta(hours=-7)
    artist_name_from: Literal["album", "track"] = "album"
    url_key: str = "web"
    disorder: timedelta = timedelta(hours=1)

    def __post_init__(self) -> None:
        if self.artist_name_from not in ("album", "track"):
            raise ValueError(
                f"artist_name_from must be 'album' or 'track', not {self.artist_name_from!r}"
            )
        if self.cap < 1 or self.lookback <= timedelta(0):
            raise ValueError("cap and lookback must be positive")


DEFAULT_RULES = LoadRules()
