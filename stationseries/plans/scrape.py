"""The scheduled run: plan, fetch, land, load, refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationseries.operators.coverage import TASK_DOCUMENTS
from stationseries.operators.merge import number_rows
from stationseries.plans import ingest, refresh
from stationseries.plans.store import Store
from stationseries.session import dealt_by
from stationseries.sources.requests import Transport, fetch_documents


def fetch_and_land(store: Store, requests: DataFrame, transport: Transport | None = None, **options) -> DataFrame:
    """Fetch each request once and land every response, failed ones included.

    The requests are numbered by interval and station before anything is
    fetched, so a response's ``doc_seq`` doesn't depend on when it came.
    Numbers go on after those already landed.  Returns the rows landed, as
    read back.  ``options`` go to :func:`fetch_documents`.
    """
    before = store.landed().agg(F.coalesce(F.max("doc_seq"), F.lit(0))).first()[0]
    numbers = number_rows(requests.select("datetime", "knmi_id"), ["datetime", "knmi_id"], before, "doc_seq")
    # Requests may bring their answers along, so no task gets many.
    numbered = dealt_by(requests, "datetime", "knmi_id", most=TASK_DOCUMENTS).join(numbers, ["datetime", "knmi_id"])
    store.append_landed(fetch_documents(numbered, transport, **options).withColumnRenamed("datetime", "request_datetime"))
    return store.landed().where(F.col("doc_seq") > before)


def run(store: Store, requests: DataFrame, transport: Transport | None = None, now: dt.datetime | str | None = None, **options) -> ingest.LoadResult:
    """Bring the store up to date with what the API answers to ``requests``.

    Responses are landed before they are parsed, then loaded first-wins, and
    the hours that gained readings are refreshed.  A failed request or a
    rejected document adds nothing and stops nothing.  Running again lands
    the responses again and changes neither readings nor rollup.
    """
    loaded = ingest.load(store, fetch_and_land(store, requests, transport, **options), now=now)
    refresh.refresh_changed(store)
    return loaded
