"""API body parsing edge cases (all documents are made up for the test)."""

import json

from enrichkit.plans.profiles import (customer_profiles, parse_api_documents,
                                      validate_api_documents)

USER = {"cell": "c1", "dob": 86400, "email": "a@x.test", "gender": "female",
        "location": {"city": "Oslo", "state": "S", "street": "1 Main", "zip": "00123"},
        "md5": "m", "name": {"first": "Ann", "last": "Lee", "title": "ms"}, "password": "p",
        "phone": "555", "picture": {"large": "l", "medium": "m", "thumbnail": "t"},
        "registered": 1000000001, "salt": "s", "sha1": "h1", "sha256": "h256", "username": "ann12"}


def doc(results, **root):
    d = {"nationality": "US", "results": results, "seed": "abc", "version": "0.8"}
    d.update(root)
    return d


def responses(spark, bodies, status=200):
    rows = [(i, f"https://api.example.test/?seed={i}", None, status, "application/json", b)
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, request_url string, fetched_at timestamp, "
                                       "http_status int, content_type string, body string")


def test_pretty_and_compact_give_same_rows(spark):
    d = doc([{"user": USER}])
    df = responses(spark, [json.dumps(d), json.dumps(d, indent=2)])
    rows = [tuple(r) for r in customer_profiles(df).collect()]
    assert len(rows) == 2 and rows[0] == rows[1]
    assert rows[0][0] == "US" and rows[0][-3:] == ("ann12", "abc", "0.8")


def test_odd_documents(spark):
    user_zip_number = dict(USER, location=dict(USER["location"], zip=38015))
    user_no_picture = {k: v for k, v in USER.items() if k != "picture"}
    user_extra = dict(USER, nat_hint="x")
    user_float_dob = dict(USER, dob=1.5)
    bodies = [
        json.dumps(doc([])), json.dumps(doc(None)), json.dumps({"seed": "s"}),
        json.dumps(doc([None])),
        json.dumps(doc([{"user": user_zip_number}])),
        json.dumps(doc([{"user": user_no_picture}])),
        json.dumps(doc([{"user": user_extra}], info={"page": 1})),
        json.dumps(doc([{"user": user_float_dob}])),
        json.dumps(doc("not an array")),
        json.dumps(doc([5, {"user": USER}])),
        "<html><body>503</body></html>",
        json.dumps(doc([{"user": USER}]))[:-30],
        json.dumps(doc([{"user": USER}])) + " trailing",
        "[1, 2]",
    ]
    out = customer_profiles(responses(spark, bodies)).collect()
    # null element, zip number, no picture, extra keys, float dob, two from the mixed array
    assert len(out) == 7
    null_row = [r for r in out if r["username"] is None and r["cell"] is None]
    assert len(null_row) == 2 and all(r["nationality"] == "US" for r in null_row)
    assert sorted(r["zip"] for r in out if r["zip"]) == ["00123", "00123", "00123", "00123", "38015"]
    assert sum(1 for r in out if r["username"] and r["large"] is None) == 1
    assert sum(1 for r in out if r["username"] and r["dob"] is None) == 1


def test_parse_and_validate(spark):
    bodies = [json.dumps(doc([{"user": USER}, None])), json.dumps(doc([])),
              json.dumps({"error": "slow down"}), "<html/>", json.dumps(doc("x"))]
    df = responses(spark, bodies)
    parsed = {r["response_id"]: r for r in parse_api_documents(df).collect()}
    assert parsed[0]["valid"] and parsed[0]["results"] == 2 and parsed[0]["seed"] == "abc"
    assert parsed[1]["results"] == 0
    assert parsed[2]["valid"] and parsed[2]["results"] is None and parsed[2]["nationality"] is None
    assert not parsed[3]["valid"] and parsed[3]["seed"] is None
    assert parsed[4]["valid"] and parsed[4]["results"] is None
    reasons = {r["response_id"]: r["reason"] for r in validate_api_documents(df).collect()}
    assert reasons == {0: "null_record", 1: "no_results", 2: "no_results", 3: "not_json", 4: "no_results"}


def test_http_error_reason(spark):
    df = responses(spark, [json.dumps(doc([{"user": USER}]))], status=429)
    assert [r["reason"] for r in validate_api_documents(df).collect()] == ["http_error"]


def test_group_of_wrong_shape_keeps_other_fields(spark):
    odd_user = dict(USER, location="somewhere", name=["Ann", "Lee"], username="bob7")
    bodies = [json.dumps(doc([{"user": odd_user}, {"user": "not an object"}, {"user": USER}]))]
    out = {(r["username"], r["cell"], r["city"], r["first"], r["large"])
           for r in customer_profiles(responses(spark, bodies)).collect()}
    assert out == {("bob7", "c1", None, None, "l"), (None, None, None, None, None),
                   ("ann12", "c1", "Oslo", "Ann", "l")}
