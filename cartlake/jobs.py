"""Registry of the batch jobs that run on a folder of exports and of the streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartlake.models import queries as models
from cartlake.plans import queries as plans
from cartlake.quality import queries as quality
from cartlake.reports import queries as reports
from cartlake.sources.exports import read_sources
from cartlake.streaming import queries as streaming
from cartlake.streaming.job import StreamJob
from cartlake.streaming.layers import BronzeIngest, GoldRevenue, SilverAppend
from cartlake.streaming.orders import CustomerSessions, OrderState, StalledOrders
from cartlake.streaming.payments import HourlyPayments, PaymentMatch

# The public functions of each package's ``queries`` module.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (plans, quality, reports, models, streaming)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

_STANDALONE_STREAMS = (
    BronzeIngest,
    HourlyPayments,
    PaymentMatch,
    OrderState,
    StalledOrders,
    CustomerSessions,
)
_STATIC_JOIN_STREAMS = (SilverAppend, GoldRevenue)

STREAMS: dict[str, type[StreamJob]] = {
    cls.name: cls for cls in (*_STANDALONE_STREAMS, *_STATIC_JOIN_STREAMS)
}


def build_stream(name: str, spark: SparkSession, data_dir: str, root: str) -> StreamJob:
    """Build the named streaming job. Jobs with a stream-static join use the exports as they are at build time."""
    cls = STREAMS[name]
    return (
        cls(spark, root, read_sources(spark, data_dir))
        if cls in _STATIC_JOIN_STREAMS
        else cls(spark, root)
    )
