"""Identity groups on real profile rows against a plain union-find."""

import os
import re

import pytest

from enrichkit.plans.profiles import customer_profiles, profile_identity_groups
from enrichkit.sources.tables import API_RESPONSES, read_table


def brute_groups(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    holders = {}
    for username, email, cell in rows:
        if username is None:
            continue
        find(username)
        key = re.sub("[0-9]", "", username)
        for attr in (("k", key if key else None), ("e", email), ("c", cell)):
            if attr[1] is not None:
                if attr in holders:
                    union(username, holders[attr])
                else:
                    holders[attr] = username
    members = {}
    for u in parent:
        members.setdefault(find(u), []).append(u)
    return {u: (min(g), len(g)) for g in members.values() for u in g}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_identity_groups_match_union_find(spark, data_root, which):
    folder = os.path.join(data_root, which)
    if not os.path.isdir(folder):
        pytest.skip(f"no {which} tables")
    responses = read_table(spark, folder, API_RESPONSES)
    rows = [tuple(r) for r in customer_profiles(responses).select("username", "email", "cell").collect()]
    got = {r["username"]: (r["group_id"], r["group_size"]) for r in profile_identity_groups(responses).collect()}
    assert got == brute_groups(rows)
