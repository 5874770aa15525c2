"""Accounts: sign-up, profiles, vehicles and the refresh-token ledger.

Every batch operator applies its requests in request order. "Latest non-NULL
value per column" and "first request per key" are aggregates over an order
struct, so a caller issuing a large share of the requests is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.ordering import assign_ids, first_per_key, order_key, ranked
from wattline.operators.grouped import fold_token_chains
from wattline.session import materialize

TOKEN_DAYS = 30
PROFILE_COLUMNS = ["id", "email", "name", "phone", "role", "created_at"]
VEHICLE_ATTRIBUTES = ["make", "model", "year", "battery_capacity_kwh", "connector_type", "license_plate"]
VEHICLE_TYPES = {"year": "int", "battery_capacity_kwh": "decimal(10,2)"}


def digest(token: Column) -> Column:
    """Lower-case hex SHA-256 of the token's UTF-8 text."""
    return F.sha2(token, 256)


def latest_non_null(col: str, ts: str = "req_ts", rid: str = "req_id") -> Column:
    """Aggregate: the value of ``col`` in the latest request where it is not NULL."""
    return F.max(F.when(F.col(col).isNotNull(), F.struct(order_key(ts, rid).alias("o"), F.col(col).alias("v"))))["v"]


def user_profiles(users: DataFrame, ids: list[int] | None = None, emails: list[str] | None = None) -> DataFrame:
    """Public profile columns; the password hash is never returned. Email lookup is exact."""
    out = users.select(*PROFILE_COLUMNS)
    if ids is not None:
        out = out.where(F.col("id").isin(ids))
    if emails is not None:
        out = out.where(F.col("email").isin(emails))
    return out


def register_users(signups: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """Sign-ups in request order: ``bad_request`` (email or hash missing or empty), ``email_taken``.

    An email is taken when it equals, exactly, a stored email or that of an
    earlier accepted sign-up. Accepted sign-ups become 'driver' accounts with
    new ids. Returns ``outcomes`` (req_id, reason, user_id) and ``new_users``.
    """
    bad = (F.col("email").isNull() | (F.col("email") == "") | F.col("password_hash").isNull()
           | (F.col("password_hash") == ""))
    r = signups.withColumn("_bad", F.coalesce(bad | ~F.col("body_ok"), F.lit(True)))
    existing = users.select("email").where(F.col("email").isNotNull()).distinct().withColumn("_exists", F.lit(True))
    r = r.join(existing, "email", "left")
    candidates = r.where(~F.col("_bad") & F.col("_exists").isNull())
    winners = first_per_key(candidates, ["email"])
    r = r.join(winners, "email", "left")
    won = ~F.col("_bad") & F.col("_exists").isNull() & (F.col("_first") == F.col("req_id"))
    r = r.withColumn("reason", F.when(F.col("_bad"), F.lit("bad_request")).when(~won, F.lit("email_taken")))
    accepted = assign_ids(r.where(F.col("reason").isNull()).drop("user_id"), users, id_col="new_user_id")
    new_users = accepted.select(F.col("new_user_id").alias("id"), "email", "password_hash", "name", "phone",
                                F.lit("driver").alias("role"), F.col("req_ts").alias("created_at"),
                                F.col("req_ts").alias("updated_at"))
    outcomes = r.join(accepted.select("req_id", F.col("new_user_id").alias("_new")), "req_id", "left").select(
        "req_id", "reason", F.col("_new").alias("user_id"))
    return {"outcomes": outcomes, "new_users": new_users, "accepted": accepted}


def patch_profiles(patches: DataFrame, users: DataFrame) -> dict[str, DataFrame]:
    """Per existing user: latest non-NULL name and phone win; updated_at is the latest patch time."""
    p = patches.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    latest = p.groupBy("user_id").agg(latest_non_null("name").alias("_name"), latest_non_null("phone").alias("_phone"),
                                      F.max("req_ts").alias("_ts"))
    touched = (users.join(latest.withColumnRenamed("user_id", "id"), "id", "inner")
               .select("id", F.coalesce("_name", "name").alias("name"), F.coalesce("_phone", "phone").alias("phone"),
                       F.col("_ts").alias("updated_at")))
    updated = (users.join(touched.select("id", F.col("name").alias("_n"), F.col("phone").alias("_p"),
                                         F.col("updated_at").alias("_u")), "id", "left")
               .withColumn("name", F.when(F.col("_u").isNotNull(), F.col("_n")).otherwise(F.col("name")))
               .withColumn("phone", F.when(F.col("_u").isNotNull(), F.col("_p")).otherwise(F.col("phone")))
               .withColumn("updated_at", F.coalesce("_u", "updated_at")).drop("_n", "_p", "_u"))
    return {"touched": touched, "users": updated}


def _reset_defaults(vehicles: DataFrame, chosen: DataFrame) -> DataFrame:
    """Make ``chosen`` (user_id, _chosen, _ts) each user's only default and touch their vehicles."""
    j = vehicles.join(chosen, "user_id", "left")
    has = F.col("_chosen").isNotNull()
    return (j.withColumn("is_default", F.when(has, F.col("id") == F.col("_chosen")).otherwise(F.col("is_default")))
            .withColumn("updated_at", F.when(has, F.col("_ts")).otherwise(F.col("updated_at")))
            .drop("_chosen", "_ts"))


def add_vehicles(adds: DataFrame, vehicles: DataFrame) -> dict[str, DataFrame]:
    """Append a vehicle per add call with a caller; a default add displaces the old default (latest wins)."""
    r = adds.where(F.col("user_id").isNotNull())
    with_ids = assign_ids(r, vehicles, id_col="vehicle_id")
    flag = F.coalesce(F.col("is_default"), F.lit(False))
    new_rows = with_ids.select(F.col("vehicle_id").alias("id"), "user_id",
                               *[F.col(c).try_cast(VEHICLE_TYPES.get(c, "string")).alias(c) for c in VEHICLE_ATTRIBUTES],
                               flag.alias("is_default"), F.col("req_ts").alias("created_at"),
                               F.col("req_ts").alias("updated_at"))
    chosen = (with_ids.where(flag).groupBy("user_id")
              .agg(F.max(F.struct(order_key().alias("o"), F.col("vehicle_id").alias("v"))).alias("_m"))
              .select("user_id", F.col("_m.v").alias("_chosen"), F.col("_m.o.ts").alias("_ts")))
    all_rows = vehicles.unionByName(new_rows)
    # the default add touches all vehicles that its owner has by then; later ones have higher ids
    j = all_rows.join(chosen, "user_id", "left")
    table = (j.withColumn("is_default", F.when(F.col("_chosen").isNotNull(), F.col("id") == F.col("_chosen")).otherwise(F.col("is_default")))
             .withColumn("updated_at", F.when(F.col("id") <= F.col("_chosen"), F.col("_ts")).otherwise(F.col("updated_at")))
             .drop("_chosen", "_ts"))
    outcomes = with_ids.select("req_id", "vehicle_id", "user_id", flag.alias("is_default"))
    return {"outcomes": outcomes, "new_vehicles": new_rows, "vehicles": table}


def _owned(refs: DataFrame, vehicles: DataFrame) -> DataFrame:
    v = vehicles.select(F.col("id").alias("vehicle_id"), F.col("user_id").alias("_owner"))
    r = refs.withColumnRenamed("path_id", "vehicle_id").join(v, "vehicle_id", "left")
    return r.withColumn("_ok", F.coalesce(F.col("_owner") == F.col("user_id"), F.lit(False)))


def patch_vehicles(patches: DataFrame, vehicles: DataFrame) -> dict[str, DataFrame]:
    """Patch owned vehicles: latest non-NULL attribute values win; only ``is_default`` true moves the default.

    A value that does not fit its column counts as NULL.
    """
    r = _owned(patches.withColumns({c: F.col(c).try_cast(kind) for c, kind in VEHICLE_TYPES.items()}), vehicles)
    outcomes = r.select("req_id", "vehicle_id", F.when(~F.col("_ok"), F.lit("not_found")).alias("reason"))
    ok = r.where("_ok")
    latest = ok.groupBy("vehicle_id").agg(*[latest_non_null(c).alias(f"_{c}") for c in VEHICLE_ATTRIBUTES],
                                          F.max("req_ts").alias("_ts"))
    patched = vehicles.join(latest.withColumnRenamed("vehicle_id", "id"), "id", "left")
    for c in VEHICLE_ATTRIBUTES:
        patched = patched.withColumn(c, F.coalesce(f"_{c}", c))
    patched = patched.withColumn("updated_at", F.coalesce("_ts", "updated_at")).drop(
        *[f"_{c}" for c in VEHICLE_ATTRIBUTES], "_ts")
    chosen = (ok.where(F.coalesce(F.col("is_default"), F.lit(False))).groupBy(F.col("_owner").alias("user_id"))
              .agg(F.max(F.struct(order_key().alias("o"), F.col("vehicle_id").alias("v"))).alias("_m"))
              .select("user_id", F.col("_m.v").alias("_chosen"), F.col("_m.o.ts").alias("_ts")))
    j = patched.join(chosen, "user_id", "left")
    table = j.withColumn("is_default", F.when(F.col("_chosen").isNotNull(), F.col("id") == F.col("_chosen"))
                         .otherwise(F.col("is_default"))).drop("_chosen", "_ts")
    return {"outcomes": outcomes, "vehicles": table}


def set_default_vehicles(refs: DataFrame, vehicles: DataFrame) -> dict[str, DataFrame]:
    """The user's latest accepted set-default request picks the only default; all their vehicles are touched."""
    r = _owned(refs, vehicles).where("_ok")
    chosen = (r.groupBy(F.col("_owner").alias("user_id"))
              .agg(F.max(F.struct(order_key().alias("o"), F.col("vehicle_id").alias("v"))).alias("_m"))
              .select("user_id", F.col("_m.v").alias("_chosen"), F.col("_m.o.ts").alias("_ts")))
    table = _reset_defaults(vehicles, chosen)
    touched = table.join(chosen.select("user_id"), "user_id", "left_semi").select("id", "user_id", "is_default",
                                                                                  "updated_at")
    return {"touched": touched, "vehicles": table}


def newest_first() -> Window:
    """Latest created first (NULL counts as latest), ties by higher id."""
    return Window.partitionBy("user_id").orderBy(F.col("created_at").desc_nulls_first(), F.col("id").desc())


def latest_vehicle(vehicles: DataFrame) -> DataFrame:
    """Each user's most recently created vehicle (NULL created_at counts as latest)."""
    best = vehicles.groupBy("user_id").agg(
        F.max(F.struct(F.col("created_at").isNull().alias("n"), F.col("created_at").alias("c"),
                       F.col("id").alias("i"))).alias("_m"))
    return best.select("user_id", F.col("_m.i").alias("vehicle_id"))


def list_vehicles(vehicles: DataFrame, user_id: int | None = None) -> DataFrame:
    """Vehicles per user: default first (NULL before true), then newest first (NULL first), then id."""
    if user_id is not None:
        vehicles = vehicles.where(F.col("user_id") == F.lit(user_id))
    order = [F.col("is_default").desc_nulls_first(), F.col("created_at").desc_nulls_first(), F.col("id").desc()]
    listed = vehicles.select("id", "user_id", "is_default", "created_at")
    return ranked(listed, ["user_id"], order).drop("created_at").withColumn("position", F.col("position").cast("int"))


def delete_vehicles(refs: DataFrame, vehicles: DataFrame, bookings: DataFrame,
                    sessions: DataFrame) -> dict[str, DataFrame]:
    """Delete owned vehicles that no booking or session uses, in request order.

    ``not_found`` covers unknown, foreign and already deleted vehicles;
    ``referenced`` a vehicle in use. When a deleted vehicle was a default, the
    owner's newest surviving vehicle becomes the only default.
    """
    used = (bookings.select("vehicle_id").unionByName(sessions.select("vehicle_id"))
            .where(F.col("vehicle_id").isNotNull()).distinct().withColumn("_used", F.lit(True)))
    r = _owned(refs, vehicles).join(used, "vehicle_id", "left")
    deletable = F.col("_ok") & F.col("_used").isNull()
    r = r.withColumn("_del", deletable)
    winners = first_per_key(r.where("_del"), ["vehicle_id"])
    r = r.join(winners, "vehicle_id", "left")
    won = F.col("_del") & (F.col("_first") == F.col("req_id"))
    reason = (F.when(~F.col("_ok") | (F.col("_del") & ~won), F.lit("not_found"))
              .when(F.col("_used").isNotNull(), F.lit("referenced")))
    r = r.withColumn("reason", reason)
    gone = r.where(F.col("reason").isNull()).select(F.col("vehicle_id").alias("id"), F.col("req_ts").alias("_ts"))
    survivors = vehicles.join(gone, "id", "left_anti")
    lost_default = (vehicles.join(gone, "id").where(F.coalesce(F.col("is_default"), F.lit(False)))
                    .groupBy("user_id").agg(F.max("_ts").alias("_ts")))
    promoted = (survivors.join(lost_default.select("user_id"), "user_id", "left_semi")
                .withColumn("_rank", F.row_number().over(newest_first())).where("_rank = 1")
                .select("user_id", F.col("id").alias("_chosen")).join(lost_default, "user_id"))
    table = _reset_defaults(survivors, promoted)
    return {"outcomes": r.select("req_id", "vehicle_id", "reason"), "vehicles": table}


def presented_tokens(reqs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Adds what the ledger holds of each presented token: ``_digest``, ``_known``, ``_live`` and ``_live_until``.

    The ledger is reduced to one row per (user, digest) before the join.
    """
    unrevoked = F.col("revoked_at").isNull()
    ledger = (tokens.groupBy("user_id", F.col("token_hash").alias("_digest"))
              .agg(F.lit(True).alias("_known"), F.max(unrevoked).alias("_live"), F.max(F.when(unrevoked, F.col("expires_at"))).alias("_live_until")))
    return (reqs.withColumn("_digest", digest(F.col("refresh_token"))).join(ledger, ["user_id", "_digest"], "left")
            .withColumn("_known", F.coalesce("_known", F.lit(False))).withColumn("_live", F.coalesce("_live", F.lit(False))))


def token_reason() -> Column:
    """token_unknown, token_revoked, token_expired, or NULL for a valid token."""
    return (F.when(~F.col("_known"), F.lit("token_unknown")).when(~F.col("_live"), F.lit("token_revoked"))
            .when(F.col("_live_until") < F.col("req_ts"), F.lit("token_expired")))


def classify_tokens(reqs: DataFrame, tokens: DataFrame) -> DataFrame:
    """Adds ``token_reason``: token_unknown, token_revoked, token_expired, or NULL when the token is valid."""
    return presented_tokens(reqs, tokens).withColumn("token_reason", token_reason()).drop("_known", "_live", "_live_until")


def record_tokens(logins: DataFrame, users: DataFrame, tokens: DataFrame, days: int = TOKEN_DAYS) -> DataFrame:
    """Ledger rows for tokens issued at login to the account with that exact email."""
    u = users.select(F.col("id").alias("_uid"), "email")
    r = logins.where(F.col("refresh_token").isNotNull()).join(u, "email", "inner")
    with_ids = assign_ids(r, tokens)
    return with_ids.select("req_id", "id", F.col("_uid").alias("user_id"), digest(F.col("refresh_token")).alias("token_hash"),
                           (F.col("req_ts") + F.expr(f"INTERVAL {int(days)} DAYS")).alias("expires_at"),
                           F.lit(None).cast("timestamp_ntz").alias("revoked_at"), F.col("req_ts").alias("created_at"))


def chain_reasons(presented: DataFrame, decided: DataFrame, days: int) -> DataFrame:
    """``req_id, chain_reason`` of requests whose token is the successor that another request of the user names.

    ``decided`` holds the accepted requests among the others. Each user's chains are
    followed in request order as their sorted rows stream by.
    """
    named = presented.where("_chained").select("user_id", F.col("_digest").alias("_successor")).distinct()
    makers = decided.join(named, ["user_id", "_successor"], "left_semi")
    rows = presented.where("_chained").withColumn("decided", F.lit(False)).unionByName(makers.withColumn("decided", F.lit(True)))
    at = F.unix_micros(F.col("req_ts").cast("timestamp"))
    return (rows.repartition("user_id").sortWithinPartitions("user_id", "req_ts", "req_id")
            .select("req_id", "user_id", F.col("_digest").alias("token"), F.col("_successor").alias("successor"), at.alias("at"),
                    (at + days * 86_400_000_000).alias("valid_until"), "decided", F.col("_known").alias("known"), F.col("_live").alias("live"),
                    F.coalesce(F.unix_micros(F.col("_live_until").cast("timestamp")), F.lit(0)).alias("live_until"))
            .mapInPandas(fold_token_chains, "req_id long, chain_reason string"))


def rotate_tokens(refreshes: DataFrame, tokens: DataFrame, days: int = TOKEN_DAYS) -> dict[str, DataFrame]:
    """Refresh calls in request order: a valid token is revoked and its successor recorded, which can be rotated in turn.

    Reasons are those of :func:`classify_tokens`, judged by the ledger as earlier requests
    left it, and ``bad_request`` for a valid token sent without a successor. The first use
    of a stored token wins, which is an aggregate; only requests whose token the batch
    itself may have made depend on each other and are followed one by one. Returns
    ``outcomes``, ``new_tokens`` and the updated ``tokens`` ledger.
    """
    columns = ["req_id", "req_ts", "user_id", "_digest", "_successor", "_known", "_live", "_live_until", "_chained"]
    r = presented_tokens(refreshes, tokens).withColumn("_successor", digest(F.col("new_refresh_token")))
    named = (r.where("user_id IS NOT NULL AND _successor IS NOT NULL").select("user_id", F.col("_successor").alias("_digest")).distinct()
             .withColumn("_chained", F.lit(True)))
    r = materialize(r.join(named, ["user_id", "_digest"], "left").withColumn("_chained", F.coalesce("_chained", F.lit(False))).select(columns))
    valid = token_reason().isNull() & F.col("_successor").isNotNull()
    rotated = r.where(valid & ~F.col("_chained")).groupBy("user_id", "_digest").agg(F.min(order_key()).alias("_rotated"))
    used = F.col("_known") & (F.col("_rotated") < order_key())
    plain = (r.where(~F.col("_chained")).join(rotated, ["user_id", "_digest"], "left")
             .withColumn("reason", F.when(used, F.lit("token_revoked")).when(token_reason().isNotNull(), token_reason())
                         .when(F.col("_successor").isNull(), F.lit("bad_request"))))
    chains = chain_reasons(r, plain.where("reason IS NULL").select(columns), days)
    chained = r.where("_chained").join(chains, "req_id").withColumnRenamed("chain_reason", "reason")
    judged = materialize(plain.select(*columns, "reason").unionByName(chained.select(*columns, "reason")))
    accepted = judged.where("reason IS NULL")
    outcomes = judged.select("req_id", "reason", F.when(F.col("reason").isNull(), F.col("_successor")).alias("new_token_hash"))
    new_rows = assign_ids(accepted.select("req_id", "req_ts", "user_id", "_successor"), tokens).select(
        "id", "user_id", F.col("_successor").alias("token_hash"), (F.col("req_ts") + F.expr(f"INTERVAL {int(days)} DAYS")).alias("expires_at"),
        F.lit(None).cast("timestamp_ntz").alias("revoked_at"), F.col("req_ts").alias("created_at"), F.col("req_id").alias("_made_by"))
    return {"outcomes": outcomes, "new_tokens": new_rows.drop("_made_by"), "tokens": revoked_when_rotated(tokens, new_rows, accepted)}


def revoked_when_rotated(tokens: DataFrame, new_rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """Stored and new ledger rows; each still valid one is revoked by the first accepted rotation of its token after it was made."""
    ledger = tokens.withColumn("_made_by", F.lit(None).cast("long")).unionByName(new_rows)
    uses = accepted.select("user_id", F.col("_digest").alias("token_hash"), order_key().alias("_use"))
    made = F.struct(F.col("created_at").alias("ts"), F.col("_made_by").alias("rid"))
    first = (ledger.where("revoked_at IS NULL").join(uses, ["user_id", "token_hash"])
             .where(F.col("_made_by").isNull() | (F.col("_use") > made))
             .groupBy("id", "token_hash", "user_id").agg(F.min("_use.ts").alias("_at")))
    return (ledger.join(first, ["id", "token_hash", "user_id"], "left")
            .withColumn("revoked_at", F.coalesce("revoked_at", "_at")).select(tokens.columns))


def revoke_tokens(logouts: DataFrame, tokens: DataFrame) -> DataFrame:
    """The ledger after logouts: an unrevoked row presented by its user gets the earliest logout time."""
    first = (logouts.where(F.col("refresh_token").isNotNull())
             .groupBy("user_id", digest(F.col("refresh_token")).alias("token_hash"))
             .agg(F.min("req_ts").alias("_at")))
    return (tokens.join(first, ["user_id", "token_hash"], "left")
            .withColumn("revoked_at", F.coalesce("revoked_at", "_at")).drop("_at"))
