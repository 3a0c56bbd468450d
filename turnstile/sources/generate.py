"""Joinable raw HR extracts of any size, derived from a keyed table.

Each input row (key ``k``) becomes one employee. Values come from seeded
hashes ``h(s) = int(first 8 hex digits of md5(s + ':' + k))``, so the same
key always yields the same employee and every executor computes its rows
independently: the job is a projection over the input, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Inclusive ranges of bounded request fields; unbounded counts use 0-15.
RANGES = {
    "note_evaluation_precedente": (1, 4),
    "note_evaluation_actuelle": (1, 4),
    "niveau_hierarchique_poste": (1, 5),
    "satisfaction_employee_nature_travail": (1, 4),
    "satisfaction_employee_equipe": (1, 4),
    "satisfaction_employee_equilibre_pro_perso": (1, 4),
    "niveau_education": (1, 5),
    "nb_formations_suivies": (0, 3),
    "nombre_employee_sous_responsabilite": (0, 20),
    "distance_domicile_travail": (0, 50),
}
UNBOUNDED = (0, 15)

# Short vocabularies with mixed case and accents for the text columns.
TEXT_CHOICES = {
    "genre": ["F", "M", "f", "m", "Femme", "Homme"],
    "statut_marital": ["Célibataire", "Marié(e)", "Divorcé(e)", "Pacsé(e)"],
    "poste": ["Consultant junior", "Chef de projet", "Développeur", "Comptable", "Technicien support"],
    "domaine_etude": ["Informatique", "Gestion", "Santé", "Ingénierie", "Commerce", "Autre"],
    "ayant_enfants": ["Y", "N", "y", "n"],
    "frequence_deplacement": ["Aucun", "Occasionnel", "Frequent", "Rarement"],
}


def h(k: Column, salt: str) -> Column:
    """Seeded hash of a key: the first 8 hex digits of md5('<salt>:<k>') as an integer."""
    return F.conv(F.substring(F.md5(F.concat(F.lit(salt + ":"), k.cast("string"))), 1, 8), 16, 10).cast("long")


def _number(k: Column, name: str) -> Column:
    lo, hi = RANGES.get(name, UNBOUNDED)
    return (F.lit(lo) + F.pmod(h(k, name), F.lit(hi - lo + 1))).cast("string")


def _pick(k: Column, name: str) -> Column:
    words = TEXT_CHOICES[name]
    return F.element_at(F.array(*[F.lit(w) for w in words]), (F.pmod(h(k, name), F.lit(len(words))) + 1).cast("int"))


def generate_extracts(keyed: DataFrame, key: str = "c_custkey", segment: str = "c_mktsegment",
                      balance: str = "c_acctbal", bad_values: bool = False) -> dict[str, DataFrame]:
    """Three raw all-text extracts (evaluation, HR system, survey) from a keyed table.

    Every 50th key (offsets 1, 2, 3) is left out of one extract so joins have
    gaps, and every 40th evaluation row is repeated. With ``bad_values`` some
    raises read 'invalid' and some ages are 100.
    """
    base = keyed.select(F.col(key).cast("long").alias("k"), F.col(segment).alias("seg"), F.col(balance).alias("bal"))
    k = kk = F.col("k")
    overtime = F.pmod(h(k, "ot"), F.lit(100)) < 28
    env = F.lit(1) + F.pmod(h(k, "env"), F.lit(4))
    age = F.lit(18) + F.pmod(h(k, "age"), F.lit(43))
    raise_n = F.pmod(h(k, "raise"), F.lit(26)).cast("string")
    fmt = F.pmod(k, F.lit(3))
    raise_txt = F.when(fmt == 0, F.concat(raise_n, F.lit(" %"))).when(fmt == 1, F.concat(raise_n, F.lit("%"))).otherwise(
        F.concat(raise_n, F.lit(",5%"))
    )
    if bad_values:
        raise_txt = F.when(F.pmod(k, F.lit(97)) == 0, F.lit("invalid")).otherwise(raise_txt)
        age_txt = F.when(F.pmod(k, F.lit(89)) == 0, F.lit("100")).otherwise(age.cast("string"))
    else:
        age_txt = age.cast("string")
    leaves = F.pmod(h(k, "y"), F.lit(100)) < (
        F.lit(4) + F.when(overtime, 22).otherwise(0) + F.when(env == 1, 12).otherwise(0) + F.when(age < 30, 10).otherwise(0)
    )

    eval_cols = [
        F.concat(F.lit("E_"), kk.cast("string")).alias("eval_number"),
        env.cast("string").alias("satisfaction_employee_environnement"),
    ]
    eval_cols += [
        _number(kk, c).alias(c)
        for c in [
            "note_evaluation_precedente",
            "niveau_hierarchique_poste",
            "satisfaction_employee_nature_travail",
            "satisfaction_employee_equipe",
            "satisfaction_employee_equilibre_pro_perso",
            "note_evaluation_actuelle",
        ]
    ]
    eval_cols += [
        F.when(overtime, "Oui").otherwise("Non").alias("heure_supplementaires"),
        raise_txt.alias("augementation_salaire_precedente"),
    ]
    ev = base.filter(F.pmod(kk, F.lit(50)) != 1)
    ev = ev.select(F.explode(F.when(F.pmod(kk, F.lit(40)) == 0, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))).alias("_r"), *eval_cols).drop("_r")

    sirh = base.filter(F.pmod(kk, F.lit(50)) != 2).select(
        kk.cast("string").alias("id_employee"),
        age_txt.alias("age"),
        _pick(kk, "genre").alias("genre"),
        (F.floor(F.col("bal")) + 2000).cast("long").cast("string").alias("revenu_mensuel"),
        _pick(kk, "statut_marital").alias("statut_marital"),
        F.col("seg").alias("departement"),
        _pick(kk, "poste").alias("poste"),
        _number(kk, "nombre_experiences_precedentes").alias("nombre_experiences_precedentes"),
        _number(kk, "nombre_heures_travailless").alias("nombre_heures_travailless"),
        _number(kk, "annee_experience_totale").alias("annee_experience_totale"),
        _number(kk, "annees_dans_l_entreprise").alias("annees_dans_l_entreprise"),
        _number(kk, "annees_dans_le_poste_actuel").alias("annees_dans_le_poste_actuel"),
    )
    survey = base.filter(F.pmod(kk, F.lit(50)) != 3).select(
        kk.cast("string").alias("code_sondage"),
        F.when(leaves, "Oui").otherwise("Non").alias("a_quitte_l_entreprise"),
        *[
            _number(kk, c).alias(c)
            for c in [
                "nombre_participation_pee",
                "nb_formations_suivies",
                "nombre_employee_sous_responsabilite",
                "distance_domicile_travail",
                "niveau_education",
            ]
        ],
        _pick(kk, "domaine_etude").alias("domaine_etude"),
        _pick(kk, "ayant_enfants").alias("ayant_enfants"),
        _pick(kk, "frequence_deplacement").alias("frequence_deplacement"),
        _number(kk, "annees_depuis_la_derniere_promotion").alias("annees_depuis_la_derniere_promotion"),
        _number(kk, "annes_sous_responsable_actuel").alias("annes_sous_responsable_actuel"),
    )
    return {"extrait_eval": ev, "extrait_sirh": sirh, "extrait_sondage": survey}
