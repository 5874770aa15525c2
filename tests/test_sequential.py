"""Batch operators equal a one-request-at-a-time model on the real request log."""

import pytest

from tests import sequential_model as model
from wattline.plans import accounts

SCALES = ["sf0.01", "odd"]


@pytest.fixture(params=SCALES)
def data_dir(request, data_root):
    return str(data_root / request.param)


def test_register_users(spark, data_dir):
    got = {r.req_id: (r.reason, r.user_id) for r in accounts.register_users_job(spark, data_dir).collect()}
    assert got == model.register(data_dir)


def test_classify_tokens(spark, data_dir):
    got = {r.req_id: r.reason for r in accounts.classify_tokens_job(spark, data_dir).collect()}
    assert got == model.classify(data_dir)


def test_delete_vehicles(spark, data_dir):
    from wattline.operators import accounts as ac
    from wattline.plans.common import calls, table
    from wattline.sources import requests as rq

    out = ac.delete_vehicles(calls(spark, data_dir, rq.VEHICLE_DELETE), table(spark, data_dir, "vehicles"),
                             table(spark, data_dir, "bookings"), table(spark, data_dir, "sessions"))
    reasons, defaults = model.delete_vehicles(data_dir)
    assert {r.req_id: r.reason for r in out["outcomes"].collect()} == reasons
    assert {r.id: r.is_default for r in out["vehicles"].collect()} == defaults


def test_set_default_vehicles(spark, data_dir):
    got = {r.id: r.is_default for r in accounts.set_default_vehicles_job(spark, data_dir).collect()}
    assert got == model.set_default(data_dir)


def test_patch_profiles(spark, data_dir):
    got = {r.id: (r.name, r.phone, r.updated_at) for r in accounts.patch_profiles_job(spark, data_dir).collect()}
    assert got == model.patch_profiles(data_dir)


def test_add_vehicles(spark, data_dir):
    got = {r.req_id: (r.vehicle_id, r.user_id, r.is_default) for r in accounts.add_vehicles_job(spark, data_dir).collect()}
    assert got == model.add_vehicles(data_dir)


def test_patch_vehicles(spark, data_dir):
    got = {r.req_id: r.reason for r in accounts.patch_vehicles_job(spark, data_dir).collect()}
    assert got == model.patch_vehicles(data_dir)


def test_record_tokens(spark, data_dir):
    got = {r.req_id: (r.user_id, r.token_hash, r.expires_at) for r in accounts.record_tokens_job(spark, data_dir).collect()}
    assert got == model.record_tokens(data_dir)


def test_revoke_tokens(spark, data_dir):
    got = {r.id: r.revoked_at for r in accounts.revoke_tokens_job(spark, data_dir).collect()}
    assert got == model.revoke_tokens(data_dir)


def test_create_banners(spark, data_dir):
    got = {r.req_id: (r.reason, r.banner_id, r.start_at) for r in accounts.create_banners_job(spark, data_dir).collect()}
    assert got == model.create_banners(data_dir)


def test_rotate_tokens(spark, data_dir):
    got = {r.req_id: (r.reason, r.new_token_hash) for r in accounts.rotate_tokens_job(spark, data_dir).collect()}
    assert got == model.rotate_tokens(data_dir)


def test_patch_banners(spark, data_dir):
    got = {r.req_id: r.reason for r in accounts.patch_banners_job(spark, data_dir).collect()}
    assert got == model.patch_banners(data_dir)
