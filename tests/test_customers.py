"""Accounts that belong to one person. All names, addresses and numbers are made up."""

from lakeshift.operators.graphs import connected_components
from lakeshift.plans import customers


def test_accounts_are_linked_over_chains_of_contacts(spark):
    rows = [
        (9, " Ann@Example.com", "1 23"), (4, "ann@example.com ", "55"), (7, None, "5\t5"), (8, "", ""), (3, "", " "),
        (5, "55", None), (6, "änn@example.com", None),
    ]
    profiles = spark.createDataFrame(rows + rows[:2], "customer_id bigint, email string, phone_number string")
    found = customers.people(profiles).collect()
    assert sorted(map(tuple, found)) == [(3, 3), (4, 4), (5, 5), (6, 6), (7, 4), (8, 8), (9, 4)]
    assert customers.people(profiles.limit(0)).count() == 0


def test_an_email_that_many_accounts_share_makes_one_person(spark):
    profiles = spark.range(1, 3001).selectExpr("id AS customer_id", "'shop@example.com' AS email", "string(id) AS phone_number")
    assert {r.person_id for r in customers.people(profiles).collect()} == {1}


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    found = connected_components(spark.createDataFrame(chain + star + chain[:5], "a bigint, b bigint")).collect()
    assert {(r.node, r.component) for r in found} == {(i, 100) for i in range(100, 161)} | {(i, 7) for i in [7, *range(200, 260)]}
    assert len(found) == 61 + 61
