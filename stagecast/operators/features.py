"""Model features: cohort ratios, scaled vectors and ordered per-visitor sequences.

The feature step builds one row per session holding its scaled vector, stage
one-hot, ordered hit vectors and hit count.  Scoring reads those session rows
directly.  The ``model_input`` export collects a visitor's session rows, a block
at a time, into one sorted array of structs, so its four sequences are
projections of the same array and cannot fall out of step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagecast import specs
from stagecast.functions.scaling import hit_vector, session_vector, user_vector
from stagecast.functions.stages import stage_one_hot
from stagecast.operators.conform import ConsistentTables
from stagecast.operators.ranges import in_ranges, with_place, with_previous


def ordered(key: Column | str, value: Column | str) -> Column:
    """Values of a group sorted by ``key`` (ties broken by the value itself).

    One aggregate and one sort, instead of a running window that rebuilds
    every prefix.
    """
    key = F.col(key) if isinstance(key, str) else key
    value = F.col(value) if isinstance(value, str) else value
    return F.transform(F.array_sort(F.collect_list(F.struct(key.alias("k"), value.alias("v")))), lambda x: x["v"])


def client_session_totals(sessions: DataFrame) -> DataFrame:
    """Transactions and revenue summed per visitor over its consistent sessions."""
    return sessions.groupBy("client_id").agg(
        F.sum("transactions").alias("transactions"),
        F.sum("transaction_revenue").alias("transaction_revenue"),
    )


def user_sessions(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each consistent session with its visitor's brand and browser: the rows the cohorts summarise."""
    keys = users.select("client_id", "mobile_device_branding", "browser")
    return sessions.select("client_id", "session_id", "transactions", "transaction_revenue").join(
        keys, "client_id", "inner"
    )


def cohort_inputs(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per visitor: brand, browser and summed session transactions and revenue.

    Summing per visitor first turns the cohort's distinct-visitor count into a
    plain count and keeps the join at one row per visitor.
    """
    totals = client_session_totals(sessions)
    return users.select("client_id", "mobile_device_branding", "browser").join(totals, "client_id", "inner")


def cohort_ratios(
    per_client: DataFrame, by: str, prefix: str, within: Sequence[str] = (), visitors: str | None = None
) -> DataFrame:
    """Revenue per transaction and transactions per visitor of each cohort.

    ``within`` names columns that keep populations apart, such as an as-of day.  ``visitors`` names a column with
    the number of visitors that a row sums up, if it isn't one.
    """
    agg = per_client.groupBy(*within, by).agg(
        F.sum("transactions").alias("_tx"),
        F.sum("transaction_revenue").alias("_rev"),
        (F.sum(visitors) if visitors else F.count(F.lit(1))).alias("_users"),
    )
    return agg.select(
        *within,
        by,
        (F.col("_rev") / (F.col("_tx") + F.lit(specs.COHORT_EPSILON))).alias(f"{prefix}_revenue_per_transaction"),
        (F.col("_tx") / F.col("_users")).alias(f"{prefix}_transactions_per_user"),
    )


def device_cohorts(per_client: DataFrame, within: Sequence[str] = (), visitors: str | None = None) -> DataFrame:
    return cohort_ratios(per_client, "mobile_device_branding", "device", within, visitors)


def browser_cohorts(per_client: DataFrame, within: Sequence[str] = (), visitors: str | None = None) -> DataFrame:
    return cohort_ratios(per_client, "browser", "browser", within, visitors)


def join_cohorts(
    users: DataFrame, per_client: DataFrame, within: Sequence[str] = (), visitors: str | None = None
) -> DataFrame:
    """Attach both cohort ratio pairs; the browser join drops visitors with a null browser.

    Cohort tables have one row per brand or browser.  They are joined without
    a hint: adaptive execution broadcasts them once their measured size is
    below the broadcast threshold, and shuffles otherwise.
    """
    with_device = users.join(device_cohorts(per_client, within, visitors), [*within, "mobile_device_branding"], "inner")
    return with_device.join(browser_cohorts(per_client, within, visitors), [*within, "browser"], "inner")


def users_with_cohorts(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each visitor with the ratios of its brand's and its browser's cohort."""
    return join_cohorts(users, cohort_inputs(users, sessions))


def user_vectors(users_with_cohorts_df: DataFrame, bounds=specs.USER_BOUNDS) -> DataFrame:
    return users_with_cohorts_df.select("client_id", user_vector(bounds).alias("user_features"))


def hit_vectors(hits: DataFrame, bounds=specs.HIT_BOUNDS) -> DataFrame:
    """Eight scaled features per hit row (repeats kept)."""
    return hits.select("client_id", "session_id", "date_hour_minute", hit_vector(bounds).alias("vec"))


def hit_sequences(hits: DataFrame, bounds=specs.HIT_BOUNDS) -> DataFrame:
    """Each session's hit vectors in minute order, and its hit count.

    Grouping is per (client, session), so a visitor with thousands of
    sessions is spread over many tasks; a session's list is bounded by the
    minutes of one capture day times the products of a minute.
    """
    vecs = hit_vectors(hits, bounds)
    return vecs.groupBy("client_id", "session_id").agg(
        ordered("date_hour_minute", "vec").alias("hits"),
        F.count("date_hour_minute").cast("int").alias("hit_count"),
    )


def session_vectors(sessions: DataFrame, bounds=specs.SESSION_BOUNDS) -> DataFrame:
    """Fourteen-wide vector per session row."""
    return sessions.select("client_id", "session_id", session_vector(bounds).alias("vec"))


def session_rows(tables: ConsistentTables, hit_bounds=specs.HIT_BOUNDS, session_bounds=specs.SESSION_BOUNDS) -> DataFrame:
    """One row per complete session: vector, stage one-hot, ordered hits and hit count.

    All inputs are keyed by (client, session), so the joins reuse one
    partitioning.  A session id seen on two capture days keeps one row: the
    greatest vector, so the choice is deterministic.
    """
    keys = ["client_id", "session_id"]
    svec = session_vectors(tables.sessions, session_bounds).groupBy(*keys).agg(F.max("vec").alias("session_vec"))
    stages = tables.stages.select(*keys, stage_one_hot(F.col("shopping_stage")).alias("stage_vec"))
    hits = hit_sequences(tables.hits, hit_bounds)
    return svec.join(stages, keys, "inner").join(hits, keys, "inner")


def pad_hits(hits_per_session: Column, longest: Column) -> Column:
    """Right-pad every session's hit list with zero vectors to the length ``longest``."""
    zero = F.array_repeat(F.lit(0.0), specs.HIT_WIDTH)
    return F.transform(hits_per_session, lambda s: F.concat(s, F.array_repeat(zero, longest - F.size(s))))


def ordered_sessions(rows: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Session rows with ``place``, their place in the visitor's history by session id (string order), from 0.

    ``store`` writes rows and reads them back (see ``ranges``).
    """
    return with_place(in_ranges(rows, "client_id", ["session_id"], store), "client_id", ["session_id"])


def visitor_sequences(rows: DataFrame) -> DataFrame:
    """Per visitor, all its session rows sorted by session id (string order), for histories that fit into one row."""
    session = F.struct("session_id", "session_vec", "stage_vec", "hits", "hit_count")
    return rows.groupBy("client_id").agg(F.array_sort(F.collect_list(session)).alias("_s"))


def blocks(placed: DataFrame, block_sessions: int, **sequences: Column | str) -> DataFrame:
    """Each visitor's history in blocks of ``block_sessions`` sessions: one row a block, with the named sequences.

    Most visitors have one block.  ``block`` counts from 0, and the blocks of a visitor, joined in that order,
    are the whole history, so no row grows with it.
    """
    columns = {name: F.col(c) if isinstance(c, str) else c for name, c in sequences.items()}
    session = F.struct("place", *[c.alias(name) for name, c in columns.items()])
    block = F.floor(F.col("place") / block_sessions).cast("int").alias("block")
    grouped = placed.groupBy("client_id", block).agg(F.array_sort(F.collect_list(session)).alias("_s"))
    return grouped.select("client_id", "block", *[F.col(f"_s.{name}").alias(name) for name in columns])


def padded_hits(placed: DataFrame, block_sessions: int, **sequences: Column | str) -> DataFrame:
    """Blocks with ``hits_features`` padded to the visitor's longest session, and further sequences."""
    longest = placed.groupBy("client_id").agg(F.max(F.size("hits")).alias("_longest"))
    rows = blocks(placed, block_sessions, hits_features="hits", sessions_hits_count="hit_count", **sequences)
    padded = rows.join(longest, "client_id").withColumn("hits_features", pad_hits(F.col("hits_features"), F.col("_longest")))
    return padded.drop("_longest")


def model_input(placed: DataFrame, users: DataFrame, block_sessions: int) -> DataFrame:
    """Each complete visitor's user vector and four session-ordered sequences, in blocks."""
    rows = padded_hits(placed, block_sessions, sessions_features="session_vec", shopping_stages="stage_vec")
    return users.join(rows, "client_id").select(
        "client_id", "block", "user_features", "sessions_features", "hits_features", "sessions_hits_count", "shopping_stages"
    )


def previous_session_inputs(placed: DataFrame, block_sessions: int) -> DataFrame:
    """Session vectors and stage one-hots shifted one session later, zeros first, in blocks."""
    names = {"session_vec": "_session", "stage_vec": "_stage"}
    shifted = with_previous(placed, "client_id", ["session_id"], names)

    def or_zeros(column: str, width: int) -> Column:
        return F.coalesce(column, F.array_repeat(F.lit(0.0), width))

    return blocks(
        shifted,
        block_sessions,
        previous_sessions=or_zeros("_session", specs.SESSION_WIDTH),
        previous_stages=or_zeros("_stage", specs.STAGE_WIDTH),
    )
