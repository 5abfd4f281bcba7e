"""Surrogates for personal data, and the search for secrets.

All persons, numbers and credentials here are made up for the tests.
"""

import re

from pyspark.sql import functions as F

from starmart.llm import secret_scan, surrogates
from starmart.llm.secret_scan import BASE_RULES, SERVICE_RULES


def replaced(spark, *texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [row.text for row in surrogates.replace_personal_data(docs, "a key").orderBy("doc_id").collect()]


def test_surrogates_keep_kind_format_and_identity(spark):
    first, second, third = replaced(
        spark, "Mrs Anna Smith (anna@firm.org) paid 4111 1111 1111 1111, call +1 (212) 555-0187.",
        "Mr. Smith and anna@firm.org at 10.1.2.3. SSN 123-45-6789; Mrs Anna Smith", "г-н Иван Петров 4111 1111 1111 1112")
    for original in ("Anna", "Smith", "anna@", "4111 1111", "555-0187"):
        assert original not in first
    surname = re.match(r"Mrs ([A-Z]\w+) ([A-Z]\w+) \(([\w.]+@[\w.]+\.org)\) paid", first)
    assert surname[1] in surrogates.GIVEN["latin", "woman"]
    assert surname[2] in second and surname[3] in second and f"Mrs {surname[1]} {surname[2]}" in second
    assert re.search(r"at (\d+\.){3}\d+\. SSN \d{3}-\d\d-\d{4};", second) and "10.1.2.3" not in second
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4}\.$", first)
    assert re.fullmatch(r"г-н [А-Я]\w+ [А-Я]\w+ (\d{4} ){3}\d{4}", third)

    def check_sum(number):
        digits = [int(c) for c in re.sub(r"\D", "", number)][::-1]
        return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10
    assert check_sum(re.search(r"(\d{4} ){3}\d{4}", first)[0]) == 0
    assert check_sum(third[-19:]) == 1


def test_one_person_or_number_has_one_surrogate_in_every_spelling(spark):
    first, second, third = replaced(
        spark, "Call 212-555-0187 or +44 20 7946 0958, Anna@Firm.org, Mr John Smith", "(212) 555-0187, anna@firm.ORG, Mr. John Smith",
        "Mr O'Neil, Ms McDonald and Mrs Smith-Jones.")
    numbers = [re.search(r"\(?\d{3}\)?[ -]\d{3}-\d{4}", text)[0] for text in (first, second)]
    assert re.sub(r"\D", "", numbers[0]) == re.sub(r"\D", "", numbers[1]) != "2125550187"
    assert numbers[0][3] == "-" and numbers[1][0] == "(" and re.search(r"\+44 \d\d \d{4} \d{4}, ", first)
    assert first.split("Mr ")[1] == second.split("Mr. ")[1] != "John Smith"
    assert first.split(", ")[1] == second.split(", ")[1] != "anna@firm.org"
    assert not re.search("Neil|Donald|Smith|Jones", third) and re.fullmatch(r"Mr \w+, Ms \w+ and Mrs \w+\.", third)


def test_many_entities_stay_distinct_and_the_same(spark):
    # Every number in two formats, each in its own document.
    numbers = [f"{200 + i % 700}{100 + i * 7 % 900}{i:04d}" for i in range(2000)]
    texts = [f"{n[:3]}-{n[3:6]}-{n[6:]}" for n in numbers] + [f"({n[:3]}) {n[3:6]} {n[6:]}" for n in numbers]
    found = [re.sub(r"\D", "", text) for text in replaced(spark, *texts)]
    assert found[:2000] == found[2000:] and len(set(found)) == 2000 and not set(found) & set(numbers)


def test_columns_may_have_any_names(spark):
    docs = spark.createDataFrame([(1, "SSN 123-45-6789", "a", 5, "b")], "doc_id long, text string, row string, surrogates int, document string")
    found = surrogates.replace_personal_data(docs, "a key").first()
    assert found.text != "SSN 123-45-6789" and (found.row, found.surrogates, found.document) == ("a", 5, "b")


def test_clashing_surrogates_are_told_apart(spark, monkeypatch):
    monkeypatch.setattr(surrogates, "GIVEN", {k: v[:1] for k, v in surrogates.GIVEN.items()})
    names = [f"Mrs {a}a Smith" for a in ("Ann", "Bell", "Car", "Dor", "Ell")]
    found = replaced(spark, *names)
    assert len(set(found)) == len(names) and len({name.split()[-1] for name in found}) == 1


def test_other_texts_and_columns_stay(odd_documents, no_documents):
    found = surrogates.replace_personal_data(odd_documents, "a key")
    assert found.columns == odd_documents.columns
    assert sorted(found.collect(), key=str) == sorted(odd_documents.collect(), key=str)
    assert surrogates.replace_personal_data(no_documents, "a key").count() == 0


def test_secrets_equal_plain_search(spark, odd_documents):
    key = "0123456789abcdef" * 3
    texts = [f'é token = "{key}" and password:short', "PASSWD='longenough1' api-key=abc apikey : Abcdefgh9", f"AKIA{'B7' * 8} AKIAX",
             f"x{key}y{key}", "secretsecret=12345678=", f"ghp_{'a1B2' * 10} xoxb-1234567890-ab", "token=" * 40 + "abcdefgh",
             "-----BEGIN RSA PRIVATE KEY-----", "𝒳𝒴 secret: 𝒳 secret: abcdefghi",
             "".join(f"é token={'a' * (i % 12)}; " for i in range(1500))]
    docs = odd_documents.select("doc_id", "text").union(
        spark.createDataFrame([(50 + i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    found = secret_scan.find_secrets(docs).collect()
    assert len(found) == docs.count()
    by_id = {row.doc_id: [(x.start, x.rule, x.stop, x.kind) for x in row.spans] for row in found}
    for row in docs.collect():
        expected = sorted((m.start(), i, m.end(), rule.kind) for i, rule in enumerate(BASE_RULES + SERVICE_RULES)
                          for m in re.finditer(rule.pattern, row.text or "", re.ASCII) if len(m[rule.group]) >= rule.least)
        assert by_id[row.doc_id] == expected


def test_trigram_queries():
    assert secret_scan.trigram_query("(?:passwd|token)=x+") == [
        ["ass", "d=x", "pas", "ssw", "swd", "wd="], ["en=", "ken", "n=x", "oke", "tok"]]
    assert secret_scan.trigram_query("[0-9a-f]+") == []
    assert secret_scan.trigram_query("ab?cde") == [["abc", "bcd", "cde"], ["acd", "cde"]]


def test_no_documents(no_documents):
    assert secret_scan.find_secrets(no_documents).select(F.size("spans")).count() == 0
