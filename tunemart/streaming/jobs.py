"""Registry of streaming jobs that read from a broker and update tables outside the star schema."""

from functools import partial
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from tunemart.schemas.tables import Table
from tunemart.schemas.topics import LISTENS, LOGINS, PAGE_VIEWS
from tunemart.sources.brokers import Broker
from tunemart.sources.messages import decode_messages
from tunemart.streaming import alerts, metrics, twins, visits
from tunemart.streaming.runner import Step, StreamingJob, StreamTarget, start_steps
from tunemart.warehouse.facts import VERSIONED_EVENT_FACT
from tunemart.warehouse.loads import load_event_versions


class LiveJob(NamedTuple):
    """A streaming job with its input topics and output tables."""

    start: StreamingJob
    topics: list[Table]
    tables: list[Table]

    def start_on(self, broker: Broker, target: StreamTarget) -> StreamingQuery:
        """Subscribe to the job's topics and start it on the decoded streams."""
        streams = [
            decode_messages(broker.subscribe([topic])).events(topic)
            for topic in self.topics
        ]
        return self.start(*streams, target)


def _foreach_batch_job(step: Step, topic: Table, *tables: Table) -> LiveJob:
    return LiveJob(partial(start_steps, steps=[step]), [topic], list(tables))


LIVE_JOBS = {
    "distinct-listens": _foreach_batch_job(
        metrics.load_distinct_listens, LISTENS, metrics.DISTINCT_LISTENS
    ),
    "user-totals": _foreach_batch_job(
        metrics.load_user_totals,
        LISTENS,
        metrics.USER_TOTALS,
        metrics.USER_TOTALS_INPUT,
    ),
    "sliding-counts": _foreach_batch_job(
        metrics.load_sliding_counts,
        LISTENS,
        metrics.SLIDING_COUNTS,
        metrics.SLIDING_COUNTS_INPUT,
    ),
    "event-versions": _foreach_batch_job(
        load_event_versions, LISTENS, VERSIONED_EVENT_FACT
    ),
    "visits": _foreach_batch_job(
        visits.load_visits, PAGE_VIEWS, visits.VISITS, visits.VISIT_VIEWS
    ),
    "login-alerts": _foreach_batch_job(
        alerts.load_login_alerts, LOGINS, alerts.LOGIN_ALERTS, alerts.LOGIN_FAILURES
    ),
    "hourly-views": LiveJob(
        metrics.start_hourly_views, [PAGE_VIEWS], [metrics.HOURLY_VIEWS]
    ),
    "twin-matches": LiveJob(
        twins.start_twin_matching,
        [LISTENS, PAGE_VIEWS],
        [twins.MATCHES, twins.MATCH_LISTENS, twins.MATCH_VIEWS],
    ),
}
