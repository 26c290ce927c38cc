"""Jobs without a SQL statement, checked against direct Python computations."""

from __future__ import annotations

import json
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from ferrox.plans import attrition, comments, flowers, streams, topics, votes
from tests.conftest import duck_query
from tests.test_operators import _numpy_l2_logistic


def table(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _words(body: str) -> list[str]:
    out = []
    for piece in body.lower().split():
        start, end = 0, len(piece)
        while start < end and unicodedata.category(piece[start]).startswith("P"):
            start += 1
        while end > start and unicodedata.category(piece[end - 1]).startswith("P"):
            end -= 1
        if end > start:
            out.append(piece[start:end])
    return out


def test_top_words_by_company(spark, odd_tables):
    seen, counts = set(), defaultdict(Counter)
    for r in table(odd_tables, "employee_comments"):
        if r["comment_id"] in seen:
            continue
        seen.add(r["comment_id"])
        if r["body"] is not None:
            counts[r["company_code"]].update(_words(r["body"]))
    want = {(c, i + 1, w, n) for c, ctr in counts.items()
            for i, (w, n) in enumerate(sorted(ctr.items(), key=lambda kv: (-kv[1], kv[0]))[:10])}
    got = {(r.company_code, r.rank, r.word, r.n) for r in comments.top_words_by_company(spark, odd_tables).collect()}
    assert got == want


def _record_reason(value):
    if value is None:
        return "reject", "null_value", None
    try:
        doc = json.loads(bytes(value).decode("utf-8", errors="replace"))
    except ValueError:
        return "reject", "not_json", None
    fields = ("happiness", "votes", "comments", "upvotes")

    def number(x):
        if isinstance(x, bool) or x is None:
            return None
        if isinstance(x, (int, float)):
            return float(x)
        if isinstance(x, str):
            try:
                return float(x)
            except ValueError:
                return None
        return None

    if isinstance(doc, dict):
        nums = [number(doc.get(f)) for f in fields]
        return ("object", None, nums) if all(n is not None for n in nums) else ("reject", "missing_field", None)
    if isinstance(doc, list) and len(doc) == 4 and all(isinstance(x, (int, float)) and not isinstance(x, bool) for x in doc):
        return "array", None, [float(x) for x in doc]
    return "reject", "bad_shape", None


def test_record_forms(spark, odd_tables):
    want = {}
    for r in table(odd_tables, "topic_messages"):
        if r["topic"] == "attrition_records":
            want[(r["partition"], r["offset"])] = _record_reason(r["value"])[:2]
    got = {(r.partition, r.offset): (r.form, r.reason) for r in attrition.attrition_record_validation(spark, odd_tables).collect()}
    assert got == want


def test_json_to_table(spark, odd_tables):
    rows = [r for r in table(odd_tables, "topic_messages") if r["topic"] == "attrition_records"]
    got = attrition.json_to_table(spark, odd_tables).collect()
    assert len(got) == len(rows)
    by_key = {(r.partition, r.offset): r for r in got}
    for r in rows:
        g = by_key[(r["partition"], r["offset"])]
        try:
            doc = json.loads(bytes(r["value"]).decode()) if r["value"] is not None else None
        except ValueError:
            doc = None
        assert g.ok == isinstance(doc, dict)
        if isinstance(doc, dict) and isinstance(doc.get("happiness"), (int, float, str)) and not isinstance(doc.get("happiness"), bool):
            try:
                assert g.happiness == pytest.approx(float(doc["happiness"]))
            except ValueError:
                assert g.happiness is None


def test_audit_lines(spark, odd_tables):
    want = Counter()
    for r in table(odd_tables, "topic_messages"):
        payload = "None" if r["value"] is None else bytes(r["value"]).decode("utf-8", errors="replace")
        want[f"{r['topic']}\t\t{payload}\t in partition {r['partition']}"] += 1
    got = Counter(r.line for r in topics.message_audit_log(spark, odd_tables).collect())
    assert got == want


def test_delay_quantiles_within_rank_error(spark, odd_tables):
    delays = defaultdict(dict)
    for r in table(odd_tables, "happiness_votes"):
        delays[r["company_code"]][r["vote_id"]] = (r["received_at"] - r["voted_at"]).total_seconds()
    for r in votes.vote_delay_quantiles(spark, odd_tables).collect():
        values = sorted(delays[r.company_code].values())
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            ranks = [i + 1 for i, x in enumerate(values) if x == pytest.approx(v, abs=1e-6)]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_distinct_voter_estimates(spark, small_tables):
    _, exact = duck_query(small_tables, """
        SELECT company_code, CAST(date_trunc('month', timezone('UTC', voted_at)) AS DATE), count(DISTINCT employee_id)
        FROM happiness_votes WHERE employee_id IS NOT NULL AND happiness BETWEEN 1 AND 4 GROUP BY ALL""")
    exact = {(c, m): n for c, m, n in exact}
    got = {(r.company_code, r.month): r.voters_est for r in votes.distinct_voters_approx(spark, small_tables).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10 and sum(e <= 0.05 for e in errors) >= 0.9 * len(errors)


def test_company_happiness_stream(spark, odd_tables):
    _, want = duck_query(odd_tables, """
        WITH v AS (SELECT DISTINCT ON (vote_id) * FROM happiness_votes WHERE happiness BETWEEN 1 AND 4)
        SELECT company_code, count(*), avg(happiness), max(received_at) FROM v GROUP BY ALL""")
    got = {r.company_code: r for r in streams.company_happiness_stream(spark, odd_tables).collect()}
    assert set(got) == {w[0] for w in want}
    for code, n, mean, last in want:
        assert got[code].votes == n and got[code].mean_happiness == pytest.approx(mean)
        assert got[code].last_received_at == last.replace(tzinfo=None)


def test_delivered_lines(spark, odd_tables):
    want = {}
    for r in table(odd_tables, "topic_messages"):
        if r["topic"] == "lorem_ipsum" and r["value"] is not None:
            text = bytes(r["value"]).decode("utf-8", errors="replace")
            if text.endswith("\r\n"):
                text = text[:-2]
            elif text.endswith("\n"):
                text = text[:-1]
            want[(r["partition"], r["offset"])] = text
    got = {(r.partition, r.offset): r.line for r in streams.relay_output_delivery(spark, odd_tables).collect()}
    assert got == want


def _features_by_sql(tables_dir):
    _, rows = duck_query(tables_dir, attrition.ATTRITION_FEATURES_SQL.replace(
        "SELECT employee_id, company_code, happiness, votes, comments, upvotes FROM feats",
        "SELECT happiness, votes, comments, upvotes, attrition FROM feats WHERE attrition IS NOT NULL AND happiness IS NOT NULL"))
    x = np.array([r[:4] for r in rows], dtype=float)
    y = np.array([1.0 if r[4] == 1 else -1.0 for r in rows])
    return x, y


def test_attrition_training_reaches_the_optimum(spark, small_tables):
    x, y = _features_by_sql(small_tables)
    want = _numpy_l2_logistic(x, y)
    stored = attrition.attrition_classifier_train(spark, small_tables).where("label = 'leaves'").first()
    assert np.allclose(list(stored.weights) + [stored.intercept], want, rtol=1e-6, atol=1e-8)


def test_flower_training_reaches_the_optimum(spark, small_tables):
    _, rows = duck_query(small_tables, f"""
        SELECT sepal_length, sepal_width, petal_length, petal_width, {flowers._CANONICAL} AS actual
        FROM (SELECT DISTINCT ON (sample_id) * FROM flower_samples)
        WHERE {flowers._FINITE} AND {flowers._CANONICAL} IS NOT NULL""")
    x = np.array([r[:4] for r in rows], dtype=float)
    stored = {r.label: r for r in flowers.flower_classifier_train(spark, small_tables).collect()}
    for label in flowers.SPECIES:
        y = np.array([1.0 if r[4] == label else -1.0 for r in rows])
        want = _numpy_l2_logistic(x, y)
        got = stored[label]
        assert np.allclose(list(got.weights) + [got.intercept], want, rtol=1e-6, atol=1e-8)


def test_relay_reject_summary(spark, odd_tables):
    from ferrox.plans import relay

    want = defaultdict(list)
    for r in relay.relay_message_validation(spark, odd_tables).collect():
        if r.reason is not None:
            want[(r.partition, r.reason)].append(r.offset)
    got = {(r.partition, r.reason): (r.messages, r.first_offset, r.last_offset)
           for r in relay.relay_reject_summary(spark, odd_tables).collect()}
    assert got == {k: (len(v), min(v), max(v)) for k, v in want.items()}


def test_house_sales_profile(spark, odd_tables):
    from ferrox.plans import houses

    rows = table(odd_tables, "house_sales")
    cols = list(rows[0])
    repeated = len(rows) - len({tuple(r.values()) for r in rows})
    got = {r.column: r for r in houses.house_sales_profile(spark, odd_tables).collect()}
    assert set(got) == set(cols)
    for c in cols:
        values = [r[c] for r in rows]
        # values compare as SQL does: NaN equals NaN, -0.0 equals 0.0
        present = {("NaN" if isinstance(v, float) and v != v else v) for v in values if v is not None}
        g = got[c]
        assert g.nulls == sum(v is None for v in values) and g.distinct == len(present), c
        if isinstance(next(iter(present), ""), str):
            assert g.variants == len(present) - len({v.strip(" ").lower() for v in present}), c
        else:
            assert g.variants == 0
        assert g.repeated_rows == repeated


def test_assembled_features_follow_the_index_table(spark, odd_tables):
    from ferrox.operators import features
    from ferrox.plans import houses

    df = houses.listings(spark, odd_tables)
    numeric, cats = houses.numeric_features(df), houses.categorical_features(df)
    index = {}
    for r in features.category_index_table(df, cats).collect():
        index[(r.column, r.label)] = r.idx
    rows = {r["id"]: r for r in table(odd_tables, "house_sales")}

    def label(v):
        if v is None:
            return None
        return v if isinstance(v, str) else str(float(v))

    for r in houses.assemble_features(spark, odd_tables).collect():
        src = rows[r.id]
        assert len(r.features) == len(numeric) + len(cats) == 78
        for v, c in zip(r.features, numeric):
            assert (v is None and src[c] is None) or v == pytest.approx(src[c])
        for v, c in zip(r.features[len(numeric):], cats):
            assert v == index[(c, label(src[c]))], c


def test_message_values(spark, odd_tables):
    want = Counter(None if r["value"] is None else bytes(r["value"]).decode("utf-8", errors="replace")
                   for r in table(odd_tables, "topic_messages"))
    assert Counter(r.value for r in topics.message_values(spark, odd_tables).collect()) == want


def _relay_parse(value):
    if value is None:
        return "null_value", None
    text = bytes(value).decode("utf-8", errors="replace").rstrip("\r\n")
    fields = text.split(",")
    if len(fields) != 4:
        return "field_count", None
    import re
    pattern = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    parts = [f.strip(" ") for f in fields]
    if not all(pattern.match(p) for p in parts):
        return "not_number", None
    return None, [float(p) for p in parts]


def test_relay_parsing(spark, odd_tables):
    from ferrox.plans import relay

    rows = [r for r in table(odd_tables, "topic_messages") if r["topic"] == "virginicasetosa"]
    got = Counter((r.partition, r.offset, r.valid, tuple(r.features) if r.features else None)
                  for r in relay.delimited_to_features(spark, odd_tables).collect())
    want = Counter()
    for r in rows:
        reason, values = _relay_parse(r["value"])
        want[(r["partition"], r["offset"], reason is None, tuple(values) if values else None)] += 1
    assert got == want
    reasons = {(r.partition, r.offset): r.reason for r in relay.relay_message_validation(spark, odd_tables).collect()}
    assert reasons == {(r["partition"], r["offset"]): _relay_parse(r["value"])[0] for r in rows}


def test_publish_jobs_keep_every_message(spark, odd_tables):
    lines = Counter(r["line"] for r in table(odd_tables, "text_lines"))
    published = topics.topic_publish(spark, odd_tables).collect()
    assert Counter(bytes(r.value).decode() for r in published) == lines
    assert len({(r.topic, r.partition, r.offset) for r in published}) == len(published)
    source = Counter((r["topic"], r["partition"], r["timestamp"].replace(tzinfo=None), r["key"], r["value"])
                     for r in table(odd_tables, "topic_messages"))
    written = topics.topic_publish_partitioned(spark, odd_tables).collect()
    assert Counter((r.topic, r.partition, r.timestamp, None if r.key is None else bytes(r.key),
                    None if r.value is None else bytes(r.value)) for r in written) == source
    assert len({(r.topic, r.partition, r.offset) for r in written}) == len(written)


def test_disliked_comment_words(spark, odd_tables):
    seen_r, score = set(), Counter()
    for r in table(odd_tables, "comment_reactions"):
        if r["reaction_id"] in seen_r:
            continue
        seen_r.add(r["reaction_id"])
        kind = (r["reaction"] or "").strip(" ").lower()
        score[r["comment_id"]] += 1 if kind == "like" else -1 if kind == "dislike" else 0
    seen, counts = set(), defaultdict(Counter)
    for r in table(odd_tables, "employee_comments"):
        if r["comment_id"] in seen:
            continue
        seen.add(r["comment_id"])
        if r["body"] is not None and score.get(r["comment_id"], 0) < 0:
            counts[r["company_code"]].update(_words(r["body"]))
    want = {(c, i + 1, w, n) for c, ctr in counts.items()
            for i, (w, n) in enumerate(sorted(ctr.items(), key=lambda kv: (-kv[1], kv[0]))[:10])}
    got = {(r.company_code, r.rank, r.word, r.n) for r in comments.disliked_comment_words(spark, odd_tables).collect()}
    assert got == want


def test_attrition_score_drift(spark, odd_tables):
    from ferrox.plans.streams import _model
    from ferrox.sources.topics import TopicTable
    from ferrox.streaming import transforms

    source = TopicTable.dump(spark, f"{odd_tables}/topic_messages.parquet").read(topics=["attrition_records"])
    scored = transforms.attrition_scored(transforms.drop_redeliveries(source), _model(spark, odd_tables, "employee_attrition"),
                                         keep=("timestamp",)).where("status = 'scored'").collect()
    months = defaultdict(list)
    for r in scored:
        months[(r.timestamp.year, r.timestamp.month)].append((r.margin, r.label))
    got = {(r.month.year, r.month.month): r for r in attrition.attrition_score_drift(spark, odd_tables).collect()}
    assert set(got) == set(months)
    for m, rows in months.items():
        g = got[m]
        margins = sorted(x for x, _ in rows)
        n = len(margins)
        assert g.scored == n
        assert g.leaves_share == pytest.approx(sum(lbl == "leaves" for _, lbl in rows) / n)
        assert g.mean_margin == pytest.approx(sum(margins) / n)
        for q, v in ((0.1, g.p10), (0.5, g.p50), (0.9, g.p90)):
            ranks = [i + 1 for i, x in enumerate(margins) if x == pytest.approx(v)]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1
