import json

import pytest
from pyspark.sql import functions as F

from turnstile import schemas
from turnstile.operators.serving import clean_raw_input
from turnstile.plans import serving
from turnstile.sources import requests as rq

# A complete, valid request record (made-up values for the test).
SAMPLE = {
    "id_employee": 99999, "eval_number": "E_99999", "code_sondage": "80", "age": 35, "genre": "Homme",
    "statut_marital": "Marié", "ayant_enfants": "Oui", "departement": "IT", "poste": "Développeur",
    "domaine_etude": "Informatique", "frequence_deplacement": "Rarement", "heure_supplementaires": "Non",
    "revenu_mensuel": 6000.0, "augementation_salaire_precedente": 7.0, "satisfaction_employee_environnement": 3,
    "satisfaction_employee_nature_travail": 4, "satisfaction_employee_equipe": 3,
    "satisfaction_employee_equilibre_pro_perso": 3, "note_evaluation_precedente": 3, "note_evaluation_actuelle": 4,
    "niveau_hierarchique_poste": 2, "niveau_education": 3, "nb_formations_suivies": 2,
    "nombre_employee_sous_responsabilite": 0, "distance_domicile_travail": 15, "nombre_heures_travailless": 190,
    "nombre_experiences_precedentes": 2, "nombre_participation_pee": 1, "annee_experience_totale": 10,
    "annees_dans_l_entreprise": 5, "annees_dans_le_poste_actuel": 3, "annees_depuis_la_derniere_promotion": 2,
    "annes_sous_responsable_actuel": 2,
}


def variant(**changes):
    rec = dict(SAMPLE)
    for k, v in changes.items():
        if v is ...:
            rec.pop(k, None)
        else:
            rec[k] = v
    return json.dumps(rec, ensure_ascii=False)


def log(spark, records):
    rows = [(1, i, "2025-01-01 00:00:00", "api", r) for i, r in enumerate(records)]
    return spark.createDataFrame(rows, "batch_id long, position int, received_at string, source string, record string").withColumn(
        "received_at", F.col("received_at").cast("timestamp")
    )


def test_read_requests_keeps_text_as_written(spark):
    recs = [
        variant(age="35 ans", revenu_mensuel=6000.5, commentaire="héhé"),
        variant(heure_supplementaires=..., **{"heures_supplémentaires": "oui"}),
        "not json at all",
    ]
    out = {r["position"]: r for r in rq.read_requests(log(spark, recs)).collect()}
    assert out[0]["age"] == "35 ans" and out[0]["revenu_mensuel"] == "6000.5" and out[0]["unknown_fields"] == ["commentaire"]
    assert out[0]["augementation_salaire_precedente"] == "7.0" and out[0]["statut_marital"] == "Marié"
    assert out[1]["heures_supplementaires"] == "oui" and out[1]["unknown_fields"] == []
    assert out[2]["age"] is None and out[2]["unknown_fields"] == ["<unparsable>"]


def test_redelivery_counts_once_with_earliest_arrival(spark):
    df = log(spark, [variant()])
    again = df.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 HOUR"))
    out = rq.read_requests(df.union(again).union(df)).collect()
    assert len(out) == 1 and str(out[0]["received_at"]) == "2025-01-01 00:00:00"


def test_harmonize_renamed_flag(spark):
    named = dict(heure_supplementaires=..., heures_supplementaires="Oui")
    recs = [variant(**named), variant(**named, augementation_salaire_precedente=..., augmentation_salaire_precedente=9.5), variant()]
    out = {r["position"]: r for r in rq.harmonize_columns(log(spark, recs)).collect()}
    assert [out[k]["renamed"] for k in range(3)] == [False, True, True]
    assert out[1]["augementation_salaire_precedente"] == "9.5"


def test_numbers_are_read_once_for_all_rules(spark):
    plan = serving.parse_and_validate(log(spark, [variant()]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("try_cast(") <= len([f for f in schemas.REQUEST_FIELDS if f not in schemas.TEXT_FIELDS])


def test_cleaning_takes_the_numbers_read_for_validation(spark):
    staged = serving.parse_and_validate(log(spark, [variant(age="35")])).withColumn("age__n", F.col("age__n") + 6)
    assert clean_raw_input(staged).first()["age"] == 41
