"""Account jobs over the request log: sign-ups, profiles, vehicles, tokens and banners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.operators import accounts as ac
from wattline.operators import banners as bn
from wattline.operators.constraints import apply_defaults
from wattline.plans.common import calls, published, table
from wattline.sources import requests as rq


def user_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.user_profiles(table(spark, data_dir, "users"))


def register_users_run(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    out = ac.register_users(calls(spark, data_dir, rq.REGISTER), table(spark, data_dir, "users"))
    tokens = table(spark, data_dir, "refresh_tokens")
    accepted = out["accepted"].where(F.col("refresh_token").isNotNull())
    issued = ac.record_tokens(accepted, out["new_users"].select("id", "email"), tokens)
    issued = issued.drop("req_id")
    out["new_tokens"] = issued
    return out


def register_users_job(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Register every sign-up of the log, with its first token; publishes users and refresh_tokens."""
    out = register_users_run(spark, data_dir)
    return published(spark, "register_users", out["outcomes"], {
        "users": table(spark, data_dir, "users").unionByName(out["new_users"]),
        "refresh_tokens": table(spark, data_dir, "refresh_tokens").unionByName(out["new_tokens"])}, dest)


def patch_profiles_job(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    out = ac.patch_profiles(calls(spark, data_dir, rq.PROFILE), table(spark, data_dir, "users"))
    return published(spark, "patch_profiles", out["touched"], {"users": out["users"]}, dest)


def add_vehicles_job(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    out = ac.add_vehicles(calls(spark, data_dir, rq.VEHICLE_ADD), table(spark, data_dir, "vehicles"))
    return published(spark, "add_vehicles", out["outcomes"], {"vehicles": out["vehicles"]}, dest)


def patch_vehicles_job(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    out = ac.patch_vehicles(calls(spark, data_dir, rq.VEHICLE_PATCH), table(spark, data_dir, "vehicles"))
    return published(spark, "patch_vehicles", out["outcomes"], {"vehicles": out["vehicles"]}, dest)


def set_default_vehicles_job(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    out = ac.set_default_vehicles(calls(spark, data_dir, rq.VEHICLE_DEFAULT),
            table(spark, data_dir, "vehicles"))
    return published(spark, "set_default_vehicles", out["touched"], {"vehicles": out["vehicles"]}, dest)


def delete_vehicles_job(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    out = ac.delete_vehicles(calls(spark, data_dir, rq.VEHICLE_DELETE), table(spark, data_dir, "vehicles"),
            table(spark, data_dir, "bookings"), table(spark, data_dir, "sessions"))
    return published(spark, "delete_vehicles", out["outcomes"], {"vehicles": out["vehicles"]}, dest)


def latest_vehicle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.latest_vehicle(table(spark, data_dir, "vehicles"))


def list_vehicles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.list_vehicles(table(spark, data_dir, "vehicles"))


def classify_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    log = table(spark, data_dir, "api_requests")
    reqs = rq.parse_body(rq.distinct_calls(log, [rq.REFRESH]), rq.REFRESH).select(
        "req_id", "req_ts", "user_id", "refresh_token").unionByName(
        rq.parse_body(rq.distinct_calls(log, [rq.LOGOUT]), rq.LOGOUT).select(
            "req_id", "req_ts", "user_id", "refresh_token"))
    return ac.classify_tokens(reqs, table(spark, data_dir, "refresh_tokens")).select(
        "req_id", "user_id", F.col("token_reason").alias("reason"))


def record_tokens_job(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    tokens = table(spark, data_dir, "refresh_tokens")
    issued = ac.record_tokens(calls(spark, data_dir, rq.LOGIN), table(spark, data_dir, "users"), tokens)
    return published(spark, "record_tokens", issued.select("req_id", "user_id", "token_hash", "expires_at"),
                     {"refresh_tokens": tokens.unionByName(issued.drop("req_id"))}, dest)


def rotate_tokens_job(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    out = ac.rotate_tokens(calls(spark, data_dir, rq.REFRESH), table(spark, data_dir, "refresh_tokens"))
    return published(spark, "rotate_tokens", out["outcomes"], {"refresh_tokens": out["tokens"]}, dest)


def revoke_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ac.revoke_tokens(calls(spark, data_dir, rq.LOGOUT), table(spark, data_dir, "refresh_tokens")).select(
        "id", "revoked_at")


def create_banners_job(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    out = bn.create_banners(calls(spark, data_dir, rq.BANNER_ADD), table(spark, data_dir, "users"),
            table(spark, data_dir, "home_banners"))
    return published(spark, "create_banners", out["outcomes"], {"home_banners": out["banners"]}, dest)


def patch_banners_job(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    out = bn.patch_banners(calls(spark, data_dir, rq.BANNER_PATCH), table(spark, data_dir, "users"),
            table(spark, data_dir, "home_banners"))
    return published(spark, "patch_banners", out["outcomes"], {"home_banners": out["banners"]}, dest)


def apply_defaults_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate rows of sign-ups, vehicle adds and banner adds with the schema defaults filled in."""
    users = apply_defaults(calls(spark, data_dir, rq.REGISTER), "users").select(
        "req_id", F.lit("users").alias("table_name"), "role", F.lit(None).cast("boolean").alias("is_default"),
        F.lit(None).cast("int").alias("priority"), F.lit(None).cast("boolean").alias("is_active"),
        F.lit(None).cast("string").alias("target_role"), "created_at")
    vehicles = apply_defaults(calls(spark, data_dir, rq.VEHICLE_ADD), "vehicles").select(
        "req_id", F.lit("vehicles").alias("table_name"), F.lit(None).cast("string").alias("role"), "is_default",
        F.lit(None).cast("int").alias("priority"), F.lit(None).cast("boolean").alias("is_active"),
        F.lit(None).cast("string").alias("target_role"), "created_at")
    banners = apply_defaults(calls(spark, data_dir, rq.BANNER_ADD), "home_banners").select(
        "req_id", F.lit("home_banners").alias("table_name"), F.lit(None).cast("string").alias("role"),
        F.lit(None).cast("boolean").alias("is_default"), F.col("priority").cast("int"),
        F.col("is_active").cast("boolean"), "target_role", "created_at")
    return users.unionByName(vehicles).unionByName(banners)
