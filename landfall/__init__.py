"""landfall: landing-page attribution and funnel reporting for web clickstreams on Spark.

Each hit of a session is credited to the latest landing page seen in that
session, sessions are classified by device, traffic source and login state,
and a gap-free daily funnel report is built from the credited hits.
See README.md for the jobs and how to run them.
"""

from landfall.spec import PRESET, AttributionSpec

__all__ = ["PRESET", "AttributionSpec"]
