"""Last contacts, sessions and contact channels; all customers and contacts are made up."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from carteira.operators import timelines
from tests.rows import bundle

START = datetime(2025, 1, 1)


def history(rng: random.Random, contacts: int, others: int):
    """Contacts and other moments, two thirds of them of customer 1, with many equal times."""
    def moment(i):
        return {"id": i, "cliente_id": rng.choice([1, 1, 1, 1, 2, 3, 4, None]),
                "at": rng.choice([None] + [START + timedelta(days=rng.randrange(200))] * 9)}
    return [moment(i) for i in range(contacts)], [moment(i) for i in range(others)]


@pytest.fixture(scope="module")
def busy(spark):
    rng = random.Random(4)
    contacts, leads = history(rng, 600, 300)
    for c in contacts:
        c |= {"tipo": rng.choice(["Email", "Visita", "WhatsApp"]), "data_contato": c["at"]}
    for lead in leads:
        lead |= {"titulo": "x", "estagio": rng.choice(["Ganho", "Perdido", "Proposta"]), "data_atualizacao": lead["at"]}
    return contacts, leads, bundle(spark, contatos=contacts + contacts[:50], leads=leads,
                                   vendas=[{**lead, "data_venda": lead["at"]} for lead in leads])


def way(contacts, customer, end):
    """The customer's contacts up to ``end`` in order."""
    own = [c for c in contacts if c["cliente_id"] == customer and c["at"] and c["at"] <= end]
    return sorted(own, key=lambda c: (c["at"], c["id"]))


def test_last_contact_of_a_busy_customer(busy):
    contacts, leads, t = busy
    got = {r.id: r.contato_id for r in timelines.sale_last_contact(t).collect()}
    want = {s["id"]: (way(contacts, s["cliente_id"], s["at"]) or [{"id": None}])[-1]["id"]
            if s["cliente_id"] and s["at"] else None for s in leads}
    assert got == want


def test_steps_are_those_of_single_ways(busy):
    contacts, leads, t = busy
    steps, seen = Counter(), Counter()
    for lead in leads:
        if lead["cliente_id"] and lead["at"] and lead["estagio"] != "Proposta":
            types = [None, *[c["tipo"] for c in way(contacts, lead["cliente_id"], lead["at"])]]
            steps.update([(a, b, None) for a, b in zip(types, types[1:])] + [(types[-1], None, lead["estagio"] == "Ganho")])
            seen.update(set(types[1:]))
    got, got_seen = timelines.channel_steps(t)
    assert {(r.de, r.para, r.ganho): r.passos for r in got.collect() if r.passos} == dict(steps)
    assert {r.tipo: r.leads for r in got_seen.collect()} == dict(seen)


def test_effect_of_a_chain_solved_by_hand(spark):
    def lead(i, stage):
        return {"id": i, "titulo": "x", "cliente_id": i, "estagio": stage, "data_atualizacao": START}
    contacts = [(1, 1, "Email"), (2, 2, "Email"), (3, 2, "Visita")]
    rows = [{"id": i, "cliente_id": c, "tipo": kind, "data_contato": START - timedelta(days=9 - i)} for i, c, kind in contacts]
    # From the start: 2/3 to Email, 1/3 won. From Email: 1/2 won, 1/2 to Visita, which is always lost.
    t = bundle(spark, contatos=rows, leads=[lead(1, "Ganho"), lead(2, "Perdido"), lead(3, "Ganho")])
    got = {r.tipo: r for r in timelines.contact_channel_effect(t).collect()}
    assert (got["Email"].leads, got["Visita"].leads) == (2, 1)
    assert got["Email"].chance_sem == pytest.approx(1 / 3) and got["Email"].efeito == pytest.approx(1 / 2)
    assert got["Visita"].chance_sem == pytest.approx(2 / 3) and got["Visita"].efeito == 0
    lost = bundle(spark, contatos=rows, leads=[lead(1, "Perdido")])
    assert timelines.contact_channel_effect(lost).count() == 0


def test_a_session_lasts_while_contacts_are_close(spark):
    days = [0, 30, 60, 60, 90.00001, 200]
    rows = [{"id": i, "cliente_id": 7, "tipo": "Email", "data_contato": START + timedelta(days=d)} for i, d in enumerate(days)]
    got = timelines.contact_sessions(bundle(spark, contatos=rows + rows[:2])).orderBy("sessao").collect()
    assert [(r.sessao, r.contatos, (r.fim - r.inicio).days) for r in got] == [(1, 4, 60), (2, 1, 0), (3, 1, 0)]
