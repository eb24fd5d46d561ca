"""Decode, validate and unnest API response documents.

A response row carries ``doc_seq``, request metadata, an HTTP ``status`` and
the response ``body``.  A good body is a CoverageJSON document whose time
axis ``domain.axes.t.values`` and measure arrays ``ranges.<p>.values`` are
aligned by position; the station is the first ``x`` and ``y`` value and the
``inspiregloss:Identifier`` text.

Everything here is narrow (no shuffle) except :func:`spread_documents` and
:func:`distinct_documents`, which keep one row per ``doc_seq``.

Checks, in the order that decides a rejected document's reason:

``http_status``        status is 300 or above
``malformed_json``     body null, not exactly one JSON object
``missing_field``      time axis or a measure array absent or not an array
``length_mismatch``    a measure array longer or shorter than the time axis
``bad_value``          a cell that is not a float
``bad_timestamp``      a time value that is not ISO 8601 date-time text
``bad_location``       first x or y value missing or not a number
``missing_identifier`` identifier absent or not a string
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationseries.functions.time import parse_iso_instant
from stationseries.functions.values import float_cell, is_string, number
from stationseries.schema import IDENTIFIER_KEY, PARAMS
from stationseries.session import dealt_by

CORRUPT = "_corrupt_record"

# Documents that one task decodes.
TASK_DOCUMENTS = 2_000

REASONS: tuple[str, ...] = (
    "http_status",
    "malformed_json",
    "missing_field",
    "length_mismatch",
    "bad_value",
    "bad_timestamp",
    "bad_location",
    "missing_identifier",
)

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "columnNameOfCorruptRecord": CORRUPT,
}


def coverage_schema(params=PARAMS, cell_type: T.DataType = T.DoubleType()) -> T.StructType:
    """Only the paths the checks read.

    Times are text.  Coordinates and the identifier are variants, which keep
    their JSON type.  Measure cells use ``cell_type``: doubles for the fast
    path, variants for documents with an element that is not a JSON number
    (one such element makes the whole double array unreadable).  A field of
    the wrong type comes back null on its own and leaves its siblings intact.
    """
    text_values = T.StructType([T.StructField("values", T.ArrayType(T.StringType()))])
    cell_values = T.StructType([T.StructField("values", T.ArrayType(cell_type))])
    typed_values = T.StructType([T.StructField("values", T.ArrayType(T.VariantType()))])
    axes = T.StructType(
        [
            T.StructField("x", typed_values),
            T.StructField("y", typed_values),
            T.StructField("t", text_values),
        ]
    )
    return T.StructType(
        [
            T.StructField("domain", T.StructType([T.StructField("axes", axes)])),
            T.StructField("ranges", T.StructType([T.StructField(p, cell_values) for p in params])),
            T.StructField(IDENTIFIER_KEY, T.VariantType()),
            T.StructField(CORRUPT, T.StringType()),
        ]
    )


# Follows the body in the array that it is read in.
_END = "end of body"


def _with_end(body: Column, fields=()) -> Column:
    """``body`` and an end mark as the two elements of an array, with these fields.

    Spark's reader stops after the first value.  In an array, further values
    make it longer, and other text after the object makes it unreadable.
    """
    inside = F.concat(F.lit("["), body, F.lit(f', {{"{_END}": true}}]'))
    return F.from_json(inside, T.ArrayType(T.StructType([*fields, T.StructField(_END, T.BooleanType())])), JSON_OPTIONS)


def _ends(items: Column) -> Column:
    """True when :func:`_with_end` found one object before the end mark."""
    return F.coalesce((F.size(items) == 2) & F.get(items, 0).isNotNull() & F.get(items, 1)[_END], F.lit(False))


def one_object(body: Column) -> Column:
    """True when ``body`` is exactly one JSON object; its content is only passed over."""
    return _ends(_with_end(body))


def _once(df: DataFrame, keep: list[str], **exprs: Column) -> DataFrame:
    """Evaluate ``exprs`` once per row behind a generator.

    Without this plan boundary the optimizer turns each field later taken
    from a decoded struct into its own parse of the body.
    """
    packed = F.struct(*[e.alias(k) for k, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def parse_responses(responses: DataFrame, params=PARAMS) -> DataFrame:
    """Decode bodies (narrow).  Drops ``body``; adds

    ``json_ok``; ``t`` (time texts); one ``ARRAY<DOUBLE>`` per measure whose
    elements are null where the cell is not a float; ``raw_<p>`` with the
    cell texts, only for documents with a type conflict (null otherwise);
    ``x`` and ``y`` (first coordinate when it is a number); ``identifier``
    (when it is a JSON string); ``no_identifier`` (when it is absent or JSON
    null).  A measure array is null when absent or not
    an array.  Rows with status 300 or above are not decoded.

    Documents that hold all arrays, with cells that are JSON numbers (or bare
    NaN/Infinity, or null), are read once.  Others are read again to tell what
    is wrong with them, and those with a type conflict once more, with variant
    cells for the values and text cells for the report of bad ones.
    """
    params = tuple(params)
    body = F.col("body")
    cols = [c for c in responses.columns if c != "body"]
    good = F.col("status") < 300
    schema = coverage_schema(params)
    df = _once(responses, [*cols, "body"], _items=F.when(good, _with_end(body, [f for f in schema if f.name != CORRUPT])))
    whole = F.get("_items", 0)
    axes = whole["domain"]["axes"]
    complete = _ends(F.col("_items"))
    for found in (*(axes[a]["values"] for a in ("t", "x", "y")), *(whole["ranges"][p]["values"] for p in params)):
        complete = complete & found.isNotNull()
    df = _once(df, [*cols, "body", "_items"], _complete=complete)
    rest = good & ~F.col("_complete")
    json_ok = F.when(rest, one_object(body)).when(good, True)
    df = _once(df, [*cols, "body", "_items", "_complete"], _fast=F.when(rest, F.from_json(body, schema, JSON_OPTIONS)), json_ok=json_ok)
    conflict = F.col("json_ok") & F.col("_fast")[CORRUPT].isNotNull()

    def again(cell_type):
        return F.when(conflict, F.from_json(body, coverage_schema(params, cell_type), JSON_OPTIONS))

    df = _once(df, [*cols, "_items", "_complete", "_fast", "json_ok"], _typed=again(T.VariantType()), _text=again(T.StringType()))

    def field(get):
        return F.when(F.col("_complete"), get(whole)).when(F.col("json_ok"), get(F.col("_fast")))

    def coordinate(axis):
        return field(lambda d: number(F.get(d["domain"]["axes"][axis]["values"], 0)))

    measures = []
    for p in params:
        cells = F.col("_typed")["ranges"][p]["values"]
        value = F.when(F.col("json_ok") & F.col("_typed").isNotNull(), F.transform(cells, float_cell))
        measures.append(value.otherwise(field(lambda d: d["ranges"][p]["values"])).alias(p))
        measures.append(F.when(F.col("json_ok"), F.col("_text")["ranges"][p]["values"]).alias(f"raw_{p}"))
    out = df.select(
        *cols,
        "json_ok",
        field(lambda d: d["domain"]["axes"]["t"]["values"]).alias("t"),
        *measures,
        coordinate("x").alias("x"),
        coordinate("y").alias("y"),
        field(lambda d: F.when(is_string(d[IDENTIFIER_KEY]), F.try_variant_get(d[IDENTIFIER_KEY], "$", "string"))).alias("identifier"),
        field(lambda d: d[IDENTIFIER_KEY].isNull() | F.is_variant_null(d[IDENTIFIER_KEY])).alias("no_identifier"),
    )
    out = out.withColumn("ts", instants(F.col("t")))
    # Metadata columns pass through the generator untouched, which keeps
    # the input's partitioning by doc_seq visible to later steps.
    return _once(out, cols, **{c: F.col(c) for c in out.columns if c not in cols})


# A time axis with every element in the usual ``YYYY-MM-DDTHH:MM:SSZ`` form, each followed by a comma.
_STRICT_AXIS = r"\A(?:\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z,)*+\z"


def instants(times: Column) -> Column:
    """Parse a whole time axis; elements that are not instants become null.

    An axis written entirely in the usual UTC form is checked with one
    regular expression and cast as an array; any other axis is parsed
    element by element with the general ISO 8601 rules.
    """
    joined = F.concat(F.array_join(times, ",", "null"), F.when(F.size(times) > 0, ",").otherwise(""))
    strict = times.try_cast(T.ArrayType(T.TimestampType()))
    general = F.transform(times, parse_iso_instant)
    return F.when(joined.rlike(_STRICT_AXIS), strict).otherwise(general)


def _names_where(params, pred) -> Column:
    return F.array_compact(F.array(*[F.when(pred(p), F.lit(p)) for p in params]))


def missing_fields(params=PARAMS) -> Column:
    """Names of the absent arrays ('t' first, then measures in order)."""
    names = [F.when(F.col("t").isNull(), F.lit("t"))]
    names += [F.when(F.col(p).isNull(), F.lit(p)) for p in params]
    return F.array_compact(F.array(*names))


def mismatched_lengths(params=PARAMS) -> Column:
    return _names_where(params, lambda p: F.size(F.col(p)) != F.size(F.col("t")))


def with_checks(docs: DataFrame, params=PARAMS) -> DataFrame:
    """Add the per-check columns and ``reason`` to :func:`parse_responses` output.

    ``missing`` and ``mismatched`` are null where an earlier check already
    failed.  ``sound`` marks documents whose arrays are all present and of
    equal length (whatever their cells hold).  ``reason`` is the first
    failing check, null for an accepted document.
    """
    params = tuple(params)
    parsed = (F.col("status") < 300) & F.col("json_ok")
    n_t = F.size("t")
    complete = F.col("t").isNotNull()
    for p in params:
        complete = complete & F.col(p).isNotNull()
    equal = F.lit(True)
    for p in params:
        equal = equal & (F.size(p) == n_t)
    bad_value = F.lit(False)
    for p in params:
        bad_value = bad_value | (F.size(F.array_compact(F.col(p))) != F.size(F.col(p)))
    bad_ts = F.size(F.array_compact(F.col("ts"))) != F.size(F.col("ts"))
    flags = _once(
        docs,
        docs.columns,
        _parsed=F.coalesce(parsed, F.lit(False)),
        _complete=F.coalesce(complete, F.lit(False)),
        _equal=F.coalesce(equal, F.lit(False)),
        _bad_value=F.coalesce(bad_value, F.lit(False)),
        _bad_ts=F.coalesce(bad_ts, F.lit(False)),
    )
    ok_parse, ok_complete = F.col("_parsed"), F.col("_parsed") & F.col("_complete")
    sound = ok_complete & F.col("_equal")
    reason = (
        F.when(F.col("status") >= 300, "http_status")
        .when(~F.col("json_ok"), "malformed_json")
        .when(~F.col("_complete"), "missing_field")
        .when(~F.col("_equal"), "length_mismatch")
        .when(F.col("_bad_value"), "bad_value")
        .when(F.col("_bad_ts"), "bad_timestamp")
        .when(F.col("x").isNull() | F.col("y").isNull(), "bad_location")
        .when(F.col("identifier").isNull(), "missing_identifier")
    )
    return flags.select(
        *docs.columns,
        F.when(ok_parse, missing_fields(params)).alias("missing"),
        F.when(ok_complete, mismatched_lengths(params)).alias("mismatched"),
        sound.alias("sound"),
        F.when(sound, F.col("_bad_value")).alias("bad_value"),
        F.when(sound, F.col("_bad_ts")).alias("bad_timestamp"),
        (F.col("x").isNotNull() & F.col("y").isNotNull()).alias("location_ok"),
        reason.alias("reason"),
        reason.isNull().alias("accepted"),
    )


def salvageable() -> Column:
    """True for a rejected document whose only faults are cells that are not floats or a missing identifier.

    All other checks must pass, also those after the first that failed.
    """
    named = F.col("identifier").isNotNull() | F.col("no_identifier")
    return F.coalesce(~F.col("accepted") & F.col("sound") & ~F.col("bad_timestamp") & F.col("location_ok") & named, F.lit(False))


def spread_documents(responses: DataFrame) -> DataFrame:
    """Hash-partition batch responses by ``doc_seq`` before decoding.

    Every batch use of the decoded documents keeps one row per ``doc_seq``,
    which needs this shuffle anyway; doing it first moves raw bodies
    (about the size of the decoded arrays) and spreads the costly decoding
    over tasks of ``TASK_DOCUMENTS``, however few and large the input files
    are.  Copies are dropped before they are decoded.  Streams are left alone.
    """
    if responses.isStreaming:
        return responses
    return distinct_documents(dealt_by(responses, "doc_seq", most=TASK_DOCUMENTS))


def validated_documents(responses: DataFrame, params=PARAMS) -> DataFrame:
    """Parse and check every document; copies are left only in a stream."""
    return with_checks(parse_responses(spread_documents(responses), params), params)


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row per ``doc_seq``.

    Rows sharing a ``doc_seq`` are re-landed copies of one document, so any
    of them will do.
    """
    return docs.dropDuplicates(["doc_seq"])


def verdicts(responses: DataFrame, params=PARAMS) -> DataFrame:
    """``doc_seq, accepted, reason`` for every distinct document."""
    return validated_documents(responses, params).select("doc_seq", "accepted", "reason")


def unnest(docs: DataFrame, params=PARAMS, keep=("doc_seq",), empty: bool = False) -> DataFrame:
    """One row per time point of sound documents.

    Adds ``pos`` (0-based), ``raw_timestamp``, ``timestamp`` (null when the
    text is not an instant) and the measures as doubles (null when the cell
    is not a float).  ``keep`` lists document columns carried onto each row.
    With ``empty``, a document without time points gives one row of nulls.
    """
    params = tuple(params)
    explode = F.posexplode_outer if empty else F.posexplode
    zipped = F.arrays_zip(F.col("t"), F.col("ts"), *[F.col(p) for p in params])
    exploded = docs.where(F.col("sound")).select(*keep, explode(zipped).alias("pos", "_cell"))
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.col("_cell")["t"].alias("raw_timestamp"),
        F.col("_cell")["ts"].alias("timestamp"),
        *[F.col("_cell")[p].alias(p) for p in params],
    )


def bad_cells(docs: DataFrame, params=PARAMS) -> DataFrame:
    """Every cell of a sound document that is not a float.

    ``raw_value`` is a string's own text, the compact JSON of an array or
    object, and null for JSON null.
    """
    params = tuple(params)
    # Documents decoded on the fast path have no cell texts; their bad
    # cells are JSON nulls, whose raw value is null.
    raws = [F.coalesce(F.col(f"raw_{p}"), F.array_repeat(F.lit(None).cast("string"), F.size(p))) for p in params]
    zipped = F.arrays_zip(*[F.col(p) for p in params], *[r.alias(f"raw_{p}") for r, p in zip(raws, params)])
    exploded = docs.where(F.col("sound") & F.col("bad_value")).select(
        "doc_seq", F.posexplode(zipped).alias("pos", "_cell")
    )
    stacked = exploded.select(
        "doc_seq",
        F.col("pos").cast("int").alias("pos"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(p).alias("parameter"),
                        F.col("_cell")[p].alias("value"),
                        F.col("_cell")[f"raw_{p}"].alias("raw_value"),
                    )
                    for p in params
                ]
            )
        ).alias("_kv"),
    )
    return stacked.where(F.col("_kv")["value"].isNull()).select(
        "doc_seq", "pos", F.col("_kv")["parameter"].alias("parameter"), F.col("_kv")["raw_value"].alias("raw_value")
    )
