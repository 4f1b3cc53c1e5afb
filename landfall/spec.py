"""The attribution rules: which pages anchor a visit, what counts as a funnel
step or a tracked click, how sessions are split into audiences and where a
session's traffic came from.

Everything the jobs match on lives here, so a site with other URLs can pass
its own :class:`AttributionSpec` instead of editing the jobs. ``PRESET`` holds
the rules of the events site the report was designed for.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Step:
    """A funnel step.

    ``kind`` is ``"anchor"`` (the stripped URL equals the hit's anchor) or
    ``"url"``: the full URL contains every string in ``contains`` and matches
    every Java regex in ``matches`` (unanchored, case-sensitive).
    """

    name: str
    kind: str = "url"
    contains: tuple[str, ...] = ()
    matches: tuple[str, ...] = ()
    label: str = ""


@dataclass(frozen=True)
class Click:
    """A tracked click: an event name, optionally with a CSS class substring."""

    name: str
    event_name: str
    class_contains: str | None = None
    label: str = ""


@dataclass(frozen=True)
class Segment:
    """An audience. ``login_flag`` / ``registered_flag`` of ``None`` mean any."""

    name: str
    login_flag: int | None = None
    registered_flag: int | None = None


@dataclass(frozen=True)
class SourceRule:
    """A traffic-source rule; the first rule that any hit of a session meets wins.

    Model rules (``any_page=False``): a hit qualifies when its URL contains
    ``landing`` and (contains one of ``url_contains`` or its lower-cased
    utm_source is one of ``utm_values``).

    Script rules (``any_page=True``): a hit qualifies when its URL contains
    ``landing`` and one of ``url_contains``, or when its utm_source is one of
    ``utm_values`` on any page.
    """

    source: str
    url_contains: tuple[str, ...]
    utm_values: tuple[str, ...]


@dataclass(frozen=True)
class AttributionSpec:
    anchor_regex: str
    landing_contains: str
    login_contains: str
    registration_contains: str
    steps: tuple[Step, ...]
    clicks: tuple[Click, ...]
    segments: tuple[Segment, ...]
    source_rules: tuple[SourceRule, ...]
    default_source: str
    # Names of steps and clicks in the order in which a visitor is meant to take them.
    path: tuple[str, ...] = ()
    # Window of settled dates a daily refresh rewrites, in days before as_of.
    refresh_from_days: int = 7
    refresh_to_days: int = 2
    # Width of the time slices the anchor scan splits sessions into.
    slice_micros: int = 3_600_000_000
    # The same for hits with neither browser id nor session id, which form one session.
    anonymous_slice_micros: int = 1_000_000
    segment_total: str = "All"
    segment_parts: tuple[str, str] = ("login", "UnloginAll")
    segment_nested: tuple[str, str] = ("UnloginAll", "UnloginNew")

    # Column names derived from the rules, in report order.
    def session_measure(self, seg: str, step: Step) -> str:
        return f"{seg}_{step.name}_session"

    def click_measure(self, seg: str, click: Click) -> str:
        return f"Click_{seg}_{click.name}"

    def session_measures(self) -> list[str]:
        return [self.session_measure(g.name, s) for g in self.segments for s in self.steps]

    def click_measures(self) -> list[str]:
        return [self.click_measure(g.name, c) for g in self.segments for c in self.clicks]

    def participation_rate(self, seg: str) -> str:
        return f"{seg}_events_participate_rate"

    def completion_rate(self, seg: str) -> str:
        return f"{seg}_questionnaire_complete_rate"

    def rate_columns(self) -> list[str]:
        return [self.participation_rate(g.name) for g in self.segments] + [
            self.completion_rate(g.name) for g in self.segments
        ]

    def count_columns(self) -> list[str]:
        """The 28 counts in stored order: per segment its steps, then its clicks."""
        cols = []
        for g in self.segments:
            cols += [self.session_measure(g.name, s) for s in self.steps]
            cols += [self.click_measure(g.name, c) for c in self.clicks]
        return cols

    def step(self, name: str) -> Step:
        return next(s for s in self.steps if s.name == name)


# The events site's rules, as the stored report was built with them.
# Step, click and segment names become column names; labels name check results.
PRESET_STEPS = (
    Step("official_events", kind="anchor", label="official_events"),
    Step("questionnaire_entrance", contains=("surveys", "responses/new"), label="questionnaire_entrance"),
    Step("questionnaire_complete", contains=("surveys",), matches=("responses/[0-9]",), label="questionnaire_complete"),
    Step("LP_after_questionnaire_complete", contains=("surveys", "content"), label="lp_after_complete"),
)

PRESET_CLICKS = (
    Click("event_participation", "OfficialEventsClick", "participateBtn", label="event_participation_click"),
    Click("questionnaire_complete_event_participation", "OfficialEventsClick", "squareBtnM", label="questionnaire_complete_click"),
    Click("googleform_event_participation", "AfterQuestionnaireGoogleFormClick", None, label="googleform_click"),
)

# is_logged_in_at_official_events = 1 marks sessions that reach the login page
# at or after landing, i.e. that were not logged in on arrival.
PRESET_SEGMENTS = (
    Segment("All"),
    Segment("login", login_flag=0),
    Segment("UnloginAll", login_flag=1),
    Segment("UnloginNew", login_flag=1, registered_flag=1),
)

# Entrance-source rules, in priority order.
PRESET_SOURCE_RULES = (
    SourceRule("X", url_contains=("utm_source=twitter",), utm_values=("t.co", "x")),
    SourceRule("instagram", url_contains=("utm_source=insta",), utm_values=("insta",)),
)

PRESET = AttributionSpec(
    anchor_regex="official-events/[0-9]",
    landing_contains="official-events",
    login_contains="/users/add",
    registration_contains="new_users/which",
    steps=PRESET_STEPS,
    clicks=PRESET_CLICKS,
    segments=PRESET_SEGMENTS,
    source_rules=PRESET_SOURCE_RULES,
    default_source="Organic",
    path=(
        "official_events",
        "event_participation",
        "questionnaire_entrance",
        "questionnaire_complete",
        "questionnaire_complete_event_participation",
        "LP_after_questionnaire_complete",
        "googleform_event_participation",
    ),
)

# Labels of the eight rate checks, participation rates first, in segment order.
RATE_LABELS = (
    "official_events_participate_rate",
    "login_events_participate_rate",
    "unlogin_events_participate_rate",
    "unlogin_new_events_participate_rate",
    "questionnaire_complete_rate",
    "login_questionnaire_complete_rate",
    "unlogin_questionnaire_complete_rate",
    "unlogin_new_questionnaire_complete_rate",
)
