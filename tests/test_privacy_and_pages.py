from pyspark.sql import functions as F

from sessionlens.functions.agents import device_family
from sessionlens.functions.pages import page_of_path, page_of_path_local
from sessionlens.operators.filters import filter_reserved_users, sample_users, user_sample_bucket


def _one(spark, col, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(col(F.col("v"))).first()[0]


def test_page_rules(spark):
    cases = {"/profile/7/inbox?p=2": "inbox", "/profile/7": "profile", "/profiles/7/media": "media",
             "/favicon.ico": None, "/ga?x=1": None, "/?ref=x": None, "/": None, "/healthcheck": None,
             "/info#top": "info#top", "": None}
    for path, page in cases.items():
        assert _one(spark, page_of_path, path) == page, path
    assert _one(spark, lambda c: page_of_path(c, exact_profile=True), "/profiles/7/media") == "profiles"
    local = {"/healthcheck": "healthcheck", "/ga?x=1": "ga", "/?ref=x": "__qparam__", "/favicon.ico": None,
             "/": "", "/profile/7/inbox?p=1": "inbox", "/home?tab=1": "home"}
    for path, page in local.items():
        assert _one(spark, page_of_path_local, path) == page, path


def test_device_family(spark):
    assert _one(spark, device_family, "Mozilla/5.0 (Linux; Android 4.4.2) (KHTML, like Gecko)") == "Android 4.4."
    assert _one(spark, device_family, "Opera/9.80") == "0"
    assert _one(spark, device_family, "ndroid at start") == "0"
    assert _one(spark, device_family, "x,Android,") == "Android"


def test_reserved_users_and_sampling(spark):
    df = spark.createDataFrame([(u,) for u in ["88", "0999", "1000", "abc9", "99999999999999999999", "0"]],
                               "user_id string")
    kept = sorted(r.user_id for r in filter_reserved_users(df).collect())
    assert kept == ["1000", "99999999999999999999", "abc9"]
    import hashlib
    for u in ["88", "k0001", "30000000001"]:
        h = int(hashlib.md5(u.encode()).hexdigest()[:8], 16) % 100
        assert _one(spark, user_sample_bucket, u) == h
    users = spark.createDataFrame([(str(i),) for i in range(200)], "user_id string")
    assert sample_users(users, 100).count() == 200
    half = {r.user_id for r in sample_users(users, 50).collect()}
    assert half == {r.user_id for r in sample_users(users, 50).collect()} and 0 < len(half) < 200
