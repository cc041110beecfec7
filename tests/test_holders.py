import random
from collections import Counter

import pytest
from pandas._libs.parsers import STR_NA_VALUES

from orebook.plans.holders import queries
from orebook.plans.holders.identities import resolve_holders
from orebook.plans.statements import load_statements
from orebook.register import PLACEHOLDER, STATES
from tests.support import by_hand
from tests.support.builders import raw_claims
from tests.support.compare import assert_rows_equal, create_duckdb_connection


def test_similar_holder_names_match_reference(spark, data_dir):
    names = {row["nome"] for row in by_hand.table(data_dir, "db_processos")}
    expected = by_hand.find_similar_pairs(
        {name for name in names if len(name or "") >= 10}, 2
    )
    assert_rows_equal(queries.similar_holder_names(spark, data_dir), expected)


def test_holder_groups(spark, data_dir):
    holdings = [
        (row["nome"], (row["numero"], row["ano"]))
        for row in by_hand.table(data_dir, "raw_claims")
        if None not in (row["nome"], row["numero"], row["ano"])
        and row["nome"].strip(" ")
        and row["nome"] not in {PLACEHOLDER, *STR_NA_VALUES}
    ]
    expected = []
    for component in by_hand.find_connected_components(holdings):
        names = sorted(node for node in component if isinstance(node, str))
        expected += [
            (name, names[0], len(names), len(component) - len(names)) for name in names
        ]
    assert_rows_equal(queries.holder_groups(spark, data_dir), expected)


def test_transfer_reach(spark, data_dir):
    transfers = create_duckdb_connection(data_dir).sql(
        load_statements()["holder_transfers"]
    )
    edges = transfers.select("from_nome", "to_nome").fetchall()
    source = Counter(src for src, _ in sorted(edges)).most_common(1)[0][0]
    expected = [
        (name, *path_info)
        for name, path_info in by_hand.find_shortest_paths(source, edges).items()
    ]
    assert_rows_equal(queries.transfer_reach(spark, data_dir), expected)


@pytest.mark.parametrize(("form", "n_letters"), [("MINERAÇÃO {} LTDA", 10), ("{}", 8)])
def test_context_distinguishes_typos_from_similarly_named_firms(spark, form, n_letters):
    # All names are synthetic. Each has a typo and an unrelated firm at the same edit distance.
    rng = random.Random(6)
    records, firms = [], []
    for firm_id in range(150):
        word = "".join(rng.choices("ABCDEFGHIJKLMNOP", k=n_letters))
        name, typo, non_match = map(form.format, (word, word[1:], word + "X"))
        firms.append((name, typo, non_match))
        for offset, holder in enumerate([name, non_match]):
            for process_index in range(6):
                context = {"uf": rng.choice(STATES[:5]), "subs": rng.choice(word)}
                numero = firm_id * 20 + offset * 10 + process_index
                records.append({"nome": holder, "numero": numero} | context)
            if holder == name:
                records += [
                    records[-1] | {"nome": variant} for variant in (typo, name.title())
                ]
    resolved_df = resolve_holders(raw_claims(spark, *records))
    holder_by_name = dict(resolved_df.select("nome", "holder_nome").collect())
    assert all(
        holder_by_name[name.title()] == holder_by_name[name] for name, _, _ in firms
    )
    assert sum(holder_by_name[typo] == name for name, typo, _ in firms) >= 0.95 * len(
        firms
    )
    assert sum(
        holder_by_name[non_match] != holder_by_name[name]
        for name, _, non_match in firms
    ) >= 0.95 * len(firms)


def test_resolve_holders_uses_exact_match_evidence_and_resolves_every_name(spark):
    # All names are synthetic. The title-case variants give the model positive match examples.
    rng, records = random.Random(7), []
    for firm_id in range(60):
        name = "".join(rng.choices("ABCDEFGHIJKLMNOP", k=12))
        context = {"numero": 100 + firm_id, "uf": rng.choice(STATES), "subs": name[0]}
        records += [context | {"nome": name}] * 5 + [context | {"nome": name.title()}]
    records += [
        {"nome": name, "uf": "MG"} for name in ("SERRA AZUL MINERIOS", "RIO SECO")
    ] * 9
    variants = {"SERRA AZUL MINERIOS DO NORTE": "MG", "SERRA AZUL MINERIO": "MG"}
    variants |= {
        "TERRA AZUL MINERIOS": "MT",
        "矿业公司": "AC",
        "Рудник": "AC",
        "РУДНИК": "AC",
    }
    records += [
        {"nome": name, "uf": uf} for name, uf in (variants | {"***": "AC"}).items()
    ]
    resolved = {
        row.nome: row for row in resolve_holders(raw_claims(spark, *records)).collect()
    }
    assert resolved.keys() == {record["nome"] for record in records}
    assert resolved["SERRA AZUL MINERIOS DO NORTE"].holder_nome == "SERRA AZUL MINERIOS"
    other_state = resolved["TERRA AZUL MINERIOS"]
    same_state = resolved["SERRA AZUL MINERIO"]
    assert (other_state.probability or 0) < same_state.probability
    assert [resolved[name].n_names for name in ("Рудник", "矿业公司", "***")] == [
        2,
        1,
        1,
    ]


def test_spelling_variants_resolve_to_same_holder(spark, data_dir):
    resolved_df = queries.resolve_holders(spark, data_dir)
    spellings_df = queries.holder_spellings(spark, data_dir).join(resolved_df, "nome")
    assert resolved_df.count() == resolved_df.select("nome").distinct().count()
    keys_df = spellings_df.select("name_key", "holder_id").distinct()
    assert keys_df.count() == keys_df.select("name_key").distinct().count()
