"""Secret scans; every credential here is made up for the test."""

import hashlib
import random

from encore.llm.secrets import find_secrets


def made_up(n=600):
    draw = random.Random(6)
    hexes = lambda k: "".join(draw.choices("0123456789abcdef", k=k))
    word = lambda a, b: "".join(draw.choice(["the", "and", "ion", "est", "ra", "mi"]) for _ in range(draw.randint(a, b)))
    rows, secret = [], {}
    for i in range(n):
        value, before = [
            (hexes(32), "password="), (hexes(40), 'token = "'), ("AKIA" + "".join(draw.choices("ABCDEFGHJKLMNPQRSTUVWXYZ234567", k=16)), ""),
            (word(8, 9), ""), (hexes(40), "commit "), (str(draw.randint(10**17, 10**18)), "order "),
        ][i % 6]
        text = " ".join(word(1, 3) for _ in range(12)) + f" {before}{value}" + ('"' if '"' in before else "") + "\n" + word(1, 2) + " the and"
        rows.append((i, "src/app.py" if i % 2 else None, text))
        secret[i] = i % 6 < 3
    return rows, secret


def test_secrets_are_told_from_what_looks_like_them(spark):
    rows, secret = made_up()
    docs = spark.createDataFrame(rows + [(None, None, None), (9999, "x", "")], "doc_id long, source string, text string")
    found = find_secrets(docs).collect()
    assert {r.doc_id for r in found} == set(secret)
    assert sum(r.is_secret == secret[r.doc_id] for r in found) > 0.98 * len(found)


def test_labelled_findings_decide(spark):
    rows, secret = made_up()
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    places = {r.doc_id: r.pos for r in find_secrets(docs).collect()}
    # Here the hashes of commits are what is looked for, learned from half of the documents.
    labels = [(i, places[i], float(i % 6 == 4)) for i in secret if i % 4 < 2]
    found = find_secrets(docs, spark.createDataFrame(labels, "doc_id long, pos int, label double")).collect()
    out = [r.is_secret == (r.doc_id % 6 == 4) for r in found if r.doc_id % 4 >= 2]
    assert sum(out) > 0.95 * len(out)


def found_values(spark, texts):
    """For each value looked for, whether it was found and held to be a secret."""
    rows, _ = made_up()
    rows += [(1000 + i, "src/app.py", text) for i, (text, _) in enumerate(texts)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    scored = {(r.doc_id, r.value_sha256): r.is_secret for r in found}
    return {v: scored.get((1000 + i, hashlib.sha256(v.encode()).hexdigest())) for i, (_, values) in enumerate(texts) for v in values}


def test_every_secret_of_a_word_is_scored(spark):
    # All of these keys are made up for the test.
    draw = random.Random(8)
    one, two, three, four = ("".join(draw.choices("0123456789abcdef", k=40)) for _ in range(4))
    found = found_values(spark, [
        (f"export AWS_SECRET_ACCESS_KEY={one}", [one]),
        (f'{{"service_account_name":"a","token":"{two}","client_secret":"{three}"}}', [two, three]),
        (f"https://example.org/a/long/path/to/something?user=7&api_key={four}", [four]),
    ])
    assert found == dict.fromkeys((one, two, three, four), True)


def test_values_assigned_to_secret_names_are_scored(spark):
    # All of these passwords are made up for the test.
    found = found_values(spark, [
        ('password="Tr0ub4dor&3"', ["Tr0ub4dor&3"]),
        ("db_password    =    h7!x", ["h7!x"]),
        ("{'passphrase': '4 small pigs, 17 wolves'}", ["4 small pigs, 17 wolves"]),
        ("https://example.org/?token=a1b2&secret=c3$d4&page=2", ["a1b2", "c3$d4"]),
        ("secret=" + "x1%" * 50_000, ["x1%" * 50_000]),
    ])
    assert None not in found.values(), [v[:30] for v in found if found[v] is None]
    assert found["Tr0ub4dor&3"]


def test_no_candidates(spark):
    assert find_secrets(spark.createDataFrame([(1, "a", "short words")], "doc_id long, source string, text string")).count() == 0
