"""Identity components equal a brute-force union-find over the same pairs."""

from pyspark.sql import functions as F

from webtrail.plans import jobs


def brute_force(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in parent:
        groups.setdefault(find(v), []).append(v)
    out = {}
    for members in groups.values():
        label = min(members)
        for v in members:
            out[v] = (label, len(members))
    return out


def test_components_match_union_find(spark, odd_dir):
    staged = jobs.staged(spark, odd_dir)
    pairs = {
        ("device:" + r.fpc_id, "customer:" + r.user_id)
        for r in staged.where(F.col("fpc_id").isNotNull() & F.col("user_id").isNotNull())
        .select("fpc_id", "user_id").distinct().collect()
    }
    expected = brute_force(pairs)
    got = {
        f"{r.vertex_kind}:{r.vertex_id}": (r.component_id, r.component_size)
        for r in jobs.identity_components(spark, odd_dir).collect()
    }
    assert got == expected


def test_long_chain_converges(spark):
    from webtrail.operators.identity import connected_components
    from webtrail.sources.tables import RunScratch

    n = 300
    edges = spark.createDataFrame([(f"v{i:04d}", f"v{i + 1:04d}") for i in range(n)], "u string, v string")
    labels = connected_components(edges, RunScratch(spark))
    got = {r.vertex: r.component for r in labels.collect()}
    assert len(got) == n + 1 and set(got.values()) == {"v0000"}
