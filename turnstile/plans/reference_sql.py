"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each statement reads the input tables as views under their own names and
computes what the job of the same name returns; the tests compare the two.
The rules are restated independently here: trimming of spaces and tabs,
decimal-number text, the key rule, answer vocabularies and the model formula.
"""

from __future__ import annotations

_DECIMAL = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _num(expr: str) -> str:
    t = f"trim({expr}, ' \t')"
    return f"(CASE WHEN regexp_full_match({t}, {_DECIMAL}) THEN TRY_CAST({t} AS DOUBLE) END)"


def _key(expr: str) -> str:
    v = _num(f"replace({expr}, 'E_', '')")
    return f"(CASE WHEN {v} = floor({v}) THEN TRY_CAST({v} AS BIGINT) END)"


DEDUPE_ROWS_SQL = "SELECT DISTINCT * FROM extrait_eval"

DERIVE_KEYS_SQL = f"""
SELECT 'eval' AS source, eval_number AS raw_key, {_key('eval_number')} AS id_employee FROM extrait_eval
UNION ALL
SELECT 'sirh', id_employee, {_key('id_employee')} FROM extrait_sirh
UNION ALL
SELECT 'sondage', code_sondage, {_key('code_sondage')} FROM extrait_sondage
"""

ENCODE_GENDER_SQL = """
SELECT id_employee, genre AS raw,
       CASE WHEN lower(trim(genre, ' \t')) IN ('m', 'homme', 'male') THEN 1
            WHEN lower(trim(genre, ' \t')) IN ('f', 'femme', 'female') THEN 0 END::BIGINT AS genre
FROM extrait_sirh
"""

ENCODE_OVERTIME_SQL = """
SELECT eval_number, heure_supplementaires AS raw,
       CASE WHEN lower(trim(heure_supplementaires, ' \t')) IN ('oui', 'yes', 'true') THEN 1
            WHEN lower(trim(heure_supplementaires, ' \t')) IN ('non', 'no', 'false') THEN 0 END::BIGINT AS heures_supplementaires
FROM extrait_eval
"""

ENCODE_CHILDREN_SQL = """
SELECT code_sondage, ayant_enfants AS raw,
       CASE WHEN lower(trim(ayant_enfants, ' \t')) IN ('y', 'oui', '1') THEN 1
            WHEN lower(trim(ayant_enfants, ' \t')) IN ('n', 'non', '0') THEN 0 END::BIGINT AS ayant_enfants
FROM extrait_sondage
"""

PARSE_PERCENT_SQL = f"""
SELECT eval_number, augementation_salaire_precedente AS raw,
       {_num("replace(replace(augementation_salaire_precedente, '%', ''), ',', '.')")} AS points,
       {_num("replace(replace(augementation_salaire_precedente, '%', ''), ',', '.')")} / 100.0 AS fraction
FROM extrait_eval
"""

LATEST_EMPLOYEE_ROWS_SQL = """
SELECT * FROM employee_store
QUALIFY row_number() OVER (PARTITION BY id_employee ORDER BY date_ingestion DESC) = 1
"""

_TRAVEL = """CASE
  WHEN lower(trim(frequence_deplacement, ' \t')) IN ('rarement', 'rarely', 'non') THEN 0
  WHEN lower(trim(frequence_deplacement, ' \t')) IN ('fréquemment', 'frequemment', 'frequently', 'oui') THEN 1
  WHEN lower(trim(frequence_deplacement, ' \t')) IN ('très fréquemment', 'tres frequemment', 'very frequently') THEN 2
  ELSE coalesce(CASE WHEN {n} = floor({n}) THEN TRY_CAST({n} AS BIGINT) END, 0) END""".format(
    n=_num("lower(trim(frequence_deplacement, ' \t'))")
)

_NUMERIC_INPUTS = [
    "age", "genre", "revenu_mensuel", "nombre_experiences_precedentes", "annee_experience_totale",
    "annees_dans_l_entreprise", "annees_dans_le_poste_actuel", "nombre_participation_pee", "nb_formations_suivies",
    "nombre_employee_sous_responsabilite", "distance_domicile_travail", "niveau_education", "frequence_deplacement",
    "annees_depuis_la_derniere_promotion", "annes_sous_responsable_actuel", "satisfaction_employee_environnement",
    "note_evaluation_precedente", "niveau_hierarchique_poste", "satisfaction_employee_nature_travail",
    "satisfaction_employee_equipe", "satisfaction_employee_equilibre_pro_perso", "note_evaluation_actuelle",
    "heures_supplementaires", "augementation_salaire_precedente", "improvement_evaluation", "total_satisfaction",
    "work_mobility",
]
_NUM_LONG = "\n  UNION ALL ".join(
    f"SELECT id_employee, '{c}' AS source_column, CAST({c} AS DOUBLE) AS x FROM inputs" for c in _NUMERIC_INPUTS
)
_TXT_LONG = "\n  UNION ALL ".join(
    f"SELECT id_employee, '{c}' AS source_column, {c} AS t FROM cur"
    for c in ["statut_marital", "departement", "poste", "domaine_etude"]
)

# Probability of each current employee under version lr-2025.11: the model's
# numeric terms standardised and weighted, category terms matched on trimmed
# text, NULL when any numeric input is NULL.
CURRENT_CTES = f"""
WITH cur AS (
  SELECT * FROM employee_store
  QUALIFY row_number() OVER (PARTITION BY id_employee ORDER BY date_ingestion DESC) = 1
),
m AS (
  SELECT feature, category, weight,
         coalesce(source_column, CASE WHEN category IS NULL THEN substr(feature, 6)
                                      ELSE substr(feature, 6, length(feature) - 5 - length(category) - 1) END) AS source_column,
         coalesce(center, 0.0) AS center, coalesce(nullif(scale, 0.0), 1.0) AS scale
  FROM model_coefficients WHERE model_version = 'lr-2025.11'
),
inputs AS (
  SELECT id_employee,
    CAST(age AS DOUBLE) AS age, CAST(genre AS DOUBLE) AS genre, revenu_mensuel,
    CAST(nombre_experiences_precedentes AS DOUBLE) AS nombre_experiences_precedentes,
    CAST(annee_experience_totale AS DOUBLE) AS annee_experience_totale,
    annees_dans_l_entreprise, annees_dans_le_poste_actuel,
    CAST(nombre_participation_pee AS DOUBLE) AS nombre_participation_pee,
    CAST(nb_formations_suivies AS DOUBLE) AS nb_formations_suivies,
    CAST(nombre_employee_sous_responsabilite AS DOUBLE) AS nombre_employee_sous_responsabilite,
    CAST(distance_domicile_travail AS DOUBLE) AS distance_domicile_travail,
    CAST(niveau_education AS DOUBLE) AS niveau_education,
    CAST({_TRAVEL} AS DOUBLE) AS frequence_deplacement,
    CAST(annees_depuis_la_derniere_promotion AS DOUBLE) AS annees_depuis_la_derniere_promotion,
    CAST(annes_sous_responsable_actuel AS DOUBLE) AS annes_sous_responsable_actuel,
    satisfaction_employee_environnement, note_evaluation_precedente, niveau_hierarchique_poste,
    satisfaction_employee_nature_travail, satisfaction_employee_equipe, satisfaction_employee_equilibre_pro_perso,
    note_evaluation_actuelle, CAST(heures_supplementaires AS DOUBLE) AS heures_supplementaires,
    coalesce(augementation_salaire_precedente, augmentation_salaire_precedente) AS augementation_salaire_precedente,
    note_evaluation_actuelle - note_evaluation_precedente AS improvement_evaluation,
    satisfaction_employee_nature_travail * satisfaction_employee_equipe * satisfaction_employee_equilibre_pro_perso AS total_satisfaction,
    CASE WHEN annees_dans_l_entreprise IS NULL OR annees_dans_le_poste_actuel IS NULL OR annees_dans_l_entreprise = 0 THEN 0.0
         ELSE annees_dans_le_poste_actuel / annees_dans_l_entreprise END AS work_mobility
  FROM cur
),
num_long AS (
  {_NUM_LONG}
),
num AS (
  SELECT n.id_employee,
         CASE WHEN count(n.x) = count(*) THEN sum(m.weight * (n.x - m.center) / m.scale) END AS s
  FROM num_long n JOIN m ON m.source_column = n.source_column AND m.category IS NULL AND m.feature <> 'intercept'
  GROUP BY n.id_employee
),
txt_long AS (
  {_TXT_LONG}
),
cat AS (
  SELECT c.id_employee, coalesce(sum(m.weight), 0.0) AS s
  FROM txt_long c LEFT JOIN m ON m.source_column = c.source_column AND m.category = trim(c.t, ' \t')
  GROUP BY c.id_employee
)
"""

SCORED_CURRENT_SQL = CURRENT_CTES + """
SELECT num.id_employee,
       (SELECT weight FROM m WHERE feature = 'intercept') + num.s + coalesce(cat.s, 0.0) AS z,
       1.0 / (1.0 + exp(-((SELECT weight FROM m WHERE feature = 'intercept') + num.s + coalesce(cat.s, 0.0)))) AS probability
FROM num LEFT JOIN cat USING (id_employee)
"""

PREDICT_PROBA_SQL = f"SELECT id_employee, probability FROM ({SCORED_CURRENT_SQL})"


def _band_buffered(p: str, t: float = 0.5) -> str:
    return (f"CASE WHEN {p} IS NULL THEN NULL WHEN {p} >= {t}::DOUBLE + 0.05::DOUBLE THEN 'High' "
            f"WHEN {p} < {t}::DOUBLE - 0.05::DOUBLE OR {p} < 0.20::DOUBLE THEN 'Low' ELSE 'Medium' END")


def _label(p: str, t: float = 0.5) -> str:
    return f"CASE WHEN {p} IS NULL THEN NULL WHEN {p} >= {t}::DOUBLE THEN 'Leave' ELSE 'Stay' END"


PREDICT_LABEL_SQL = f"SELECT id_employee, probability, {_label('probability')} AS prediction FROM ({SCORED_CURRENT_SQL})"

RISK_BAND_BUFFERED_SQL = (
    f"SELECT id_employee, probability, {_band_buffered('probability')} AS risk_category FROM ({SCORED_CURRENT_SQL})"
)

RISK_BAND_SYMMETRIC_SQL = f"""
SELECT id_employee, probability,
       CASE WHEN probability IS NULL THEN NULL WHEN probability >= 0.5::DOUBLE + 0.1::DOUBLE THEN 'High'
            WHEN probability <= 0.5::DOUBLE - 0.1::DOUBLE THEN 'Low' ELSE 'Medium' END AS risk_category
FROM ({SCORED_CURRENT_SQL})
"""

RISK_BAND_FIXED_SQL = f"""
SELECT id_employee, z,
       CASE WHEN z IS NULL THEN NULL WHEN z < ln(0.3::DOUBLE / 0.7::DOUBLE) THEN 'Low'
            WHEN z >= ln(0.7::DOUBLE / 0.3::DOUBLE) THEN 'High' ELSE 'Medium' END AS risk_category
FROM ({SCORED_CURRENT_SQL})
"""

LOG_ODDS_SQL = f"""
SELECT id_employee, probability,
       CASE WHEN probability IS NOT NULL THEN
         ln(least(greatest(probability, 1e-10), 1 - 1e-10) / (1 - least(greatest(probability, 1e-10), 1 - 1e-10))) END AS log_odds
FROM ({SCORED_CURRENT_SQL})
"""

PREDICTION_MESSAGE_SQL = f"""
WITH s AS (SELECT id_employee, probability, CAST(floor(10000 * probability + 0.5) AS BIGINT) AS k FROM ({SCORED_CURRENT_SQL}))
SELECT id_employee,
       CASE WHEN probability IS NOT NULL THEN
         'Employee ' || id_employee || ' is predicted to ' || {_label('probability')} || ' with '
         || CAST(k // 100 AS VARCHAR) || '.' || lpad(CAST(k % 100 AS VARCHAR), 2, '0')
         || '% attrition risk (Risk: ' || {_band_buffered('probability')} || ').' END AS message
FROM s
"""

RISK_DISTRIBUTION_SQL = f"""
WITH b AS (SELECT {_band_buffered('probability')} AS band FROM ({SCORED_CURRENT_SQL}))
SELECT r.risk_category, CAST(count(b.band) AS BIGINT) AS employees
FROM (VALUES ('High'), ('Medium'), ('Low')) r(risk_category) LEFT JOIN b ON b.band = r.risk_category
GROUP BY r.risk_category
"""

def _long(expr: str) -> str:
    n = _num(expr)
    return f"(CASE WHEN {n} IS NOT NULL THEN TRY_CAST(trunc({n}) AS BIGINT) END)"


def _text(expr: str, tokens: tuple[str, ...] = ("", "NA")) -> str:
    t = f"trim({expr}, ' 	')"
    toks = ", ".join(f"'{x}'" for x in tokens)
    return f"(CASE WHEN {t} NOT IN ({toks}) THEN {t} END)"


_RATINGS = [
    "satisfaction_employee_environnement", "note_evaluation_precedente", "niveau_hierarchique_poste",
    "satisfaction_employee_nature_travail", "satisfaction_employee_equipe",
    "satisfaction_employee_equilibre_pro_perso", "note_evaluation_actuelle",
]

CLEAN_EVAL_EXTRACT_SQL = (
    f"SELECT {_key('eval_number')} AS id_employee, "
    + ", ".join(f"{_long(c)} AS {c}" for c in _RATINGS)
    + """, CAST(CASE WHEN lower(trim(heure_supplementaires, ' 	')) IN ('oui', 'yes', 'true') THEN 1
            WHEN lower(trim(heure_supplementaires, ' 	')) IN ('non', 'no', 'false') THEN 0 END AS BIGINT) AS heures_supplementaires, """
    + _num("replace(replace(augementation_salaire_precedente, '%', ''), ',', '.')")
    + " AS augementation_salaire_precedente FROM extrait_eval"
)

CLEAN_SIRH_EXTRACT_SQL = f"""
SELECT {_key('id_employee')} AS id_employee, {_long('age')} AS age,
       CAST(CASE WHEN lower(trim(genre, ' 	')) IN ('m', 'homme', 'male') THEN 1
                 WHEN lower(trim(genre, ' 	')) IN ('f', 'femme', 'female') THEN 0 END AS BIGINT) AS genre,
       {_num('revenu_mensuel')} AS revenu_mensuel,
       {_text('statut_marital')} AS statut_marital, {_text('departement')} AS departement, {_text('poste')} AS poste,
       {_long('nombre_experiences_precedentes')} AS nombre_experiences_precedentes,
       {_long('annee_experience_totale')} AS annee_experience_totale,
       {_long('annees_dans_l_entreprise')} AS annees_dans_l_entreprise,
       {_long('annees_dans_le_poste_actuel')} AS annees_dans_le_poste_actuel
FROM extrait_sirh
"""

_TARGET = """CAST(coalesce(
  CASE WHEN trim(a_quitte_l_entreprise, ' 	') IN ('Oui', 'oui', 'OUI') THEN 1
       WHEN trim(a_quitte_l_entreprise, ' 	') IN ('Non', 'non', 'NON') THEN 0 END,
  CASE WHEN {n} = floor({n}) THEN TRY_CAST({n} AS INTEGER) END, 0) AS INTEGER)""".format(n=_num("a_quitte_l_entreprise"))

_SONDAGE_LONGS = [
    "nombre_participation_pee", "nb_formations_suivies", "nombre_employee_sous_responsabilite",
    "distance_domicile_travail", "niveau_education",
]

CLEAN_SONDAGE_EXTRACT_SQL = (
    f"SELECT {_key('code_sondage')} AS id_employee, {_TARGET} AS a_quitte_l_entreprise, "
    + ", ".join(f"{_long(c)} AS {c}" for c in _SONDAGE_LONGS)
    + f", {_text('domaine_etude')} AS domaine_etude, {_text('ayant_enfants')} AS ayant_enfants, "
    + f"{_text('frequence_deplacement')} AS frequence_deplacement, "
    + f"{_long('annees_depuis_la_derniere_promotion')} AS annees_depuis_la_derniere_promotion, "
    + f"{_long('annes_sous_responsable_actuel')} AS annes_sous_responsable_actuel FROM extrait_sondage"
)

ENCODE_TARGET_SQL = f"SELECT code_sondage, a_quitte_l_entreprise AS raw, {_TARGET} AS a_quitte_l_entreprise FROM extrait_sondage"

ENCODE_TRAVEL_SQL = f"SELECT code_sondage, frequence_deplacement AS raw, CAST({_TRAVEL} AS BIGINT) AS frequence_deplacement FROM extrait_sondage"

IMPROVEMENT_EVALUATION_SQL = f"""
SELECT id_employee, note_evaluation_actuelle, note_evaluation_precedente,
       note_evaluation_actuelle - note_evaluation_precedente AS improvement_evaluation
FROM ({CLEAN_EVAL_EXTRACT_SQL})
"""

TOTAL_SATISFACTION_SQL = f"""
SELECT id_employee,
       satisfaction_employee_nature_travail * satisfaction_employee_equipe * satisfaction_employee_equilibre_pro_perso
         AS total_satisfaction
FROM ({CLEAN_EVAL_EXTRACT_SQL})
"""

WORK_MOBILITY_SQL = f"""
SELECT id_employee,
       CASE WHEN annees_dans_l_entreprise IS NULL OR annees_dans_le_poste_actuel IS NULL OR annees_dans_l_entreprise = 0
            THEN 0.0 ELSE CAST(annees_dans_le_poste_actuel AS DOUBLE) / annees_dans_l_entreprise END AS work_mobility
FROM ({CLEAN_SIRH_EXTRACT_SQL})
"""

DROP_UNUSED_SQL = "SELECT * EXCLUDE (nombre_heures_travailless) FROM extrait_sirh"

NORMALIZE_MISSING_SQL = (
    "SELECT "
    + ", ".join(
        (_text(c, ("", "NA", "NaN", "nan")) if c in ("code_sondage", "a_quitte_l_entreprise", "domaine_etude",
                                                      "ayant_enfants", "frequence_deplacement") else _long(c))
        + f" AS {c}"
        for c in [
            "code_sondage", "a_quitte_l_entreprise", "nombre_participation_pee", "nb_formations_suivies",
            "nombre_employee_sous_responsabilite", "distance_domicile_travail", "niveau_education", "domaine_etude",
            "ayant_enfants", "frequence_deplacement", "annees_depuis_la_derniere_promotion",
            "annes_sous_responsable_actuel",
        ]
    )
    + " FROM extrait_sondage"
)

EMPLOYEE_HISTORY_SQL = """
WITH st AS (SELECT id_employee, max(date_ingestion) AS date_ingestion FROM employee_store WHERE id_employee IN (1) GROUP BY 1),
inp AS (SELECT id_employee, input_id, prediction_timestamp, features FROM model_inputs WHERE id_employee IN (1))
SELECT inp.id_employee, inp.input_id, inp.prediction_timestamp, inp.features, st.date_ingestion
FROM inp LEFT JOIN st USING (id_employee)
UNION ALL
SELECT st.id_employee, NULL, NULL, NULL, st.date_ingestion FROM st
WHERE st.id_employee NOT IN (SELECT id_employee FROM inp)
"""

_EVAL_OUT = ["id_employee", *_RATINGS, "heures_supplementaires", "augementation_salaire_precedente"]
_SIRH_OUT = [
    "age", "genre", "revenu_mensuel", "statut_marital", "departement", "poste", "nombre_experiences_precedentes",
    "annee_experience_totale", "annees_dans_l_entreprise", "annees_dans_le_poste_actuel",
]
_SONDAGE_OUT = [
    "a_quitte_l_entreprise", *_SONDAGE_LONGS, "domaine_etude", "ayant_enfants", "frequence_deplacement",
    "annees_depuis_la_derniere_promotion", "annes_sous_responsable_actuel",
]
_CHILDREN = """CAST(CASE WHEN lower(trim(ayant_enfants, ' 	')) IN ('y', 'oui', '1') THEN 1
                      WHEN lower(trim(ayant_enfants, ' 	')) IN ('n', 'non', '0') THEN 0 END AS BIGINT)"""


def _merge_sql(join: str) -> str:
    """Cleaned extracts joined on the key (NULL keys never match), children encoded, repeats removed."""
    e_cols = ", ".join(f"e.{c}" for c in _EVAL_OUT[1:])
    s_cols = ", ".join(f"s.{c}" for c in _SIRH_OUT)
    v_cols = ", ".join(f"v.{c}" for c in _SONDAGE_OUT)
    out_cols = ", ".join(
        [*_EVAL_OUT, *_SIRH_OUT]
        + [(f"{_CHILDREN} AS ayant_enfants" if c == "ayant_enfants" else c) for c in _SONDAGE_OUT]
    )
    return f"""
WITH e AS ({CLEAN_EVAL_EXTRACT_SQL}),
s AS ({CLEAN_SIRH_EXTRACT_SQL}),
v AS ({CLEAN_SONDAGE_EXTRACT_SQL}),
es AS (
  SELECT coalesce(e.id_employee, s.id_employee) AS id_employee, {e_cols}, {s_cols}
  FROM e {join} JOIN s ON e.id_employee = s.id_employee
),
esv AS (
  SELECT coalesce(es.id_employee, v.id_employee) AS id_employee, {", ".join(f"es.{c}" for c in _EVAL_OUT[1:] + _SIRH_OUT)}, {v_cols}
  FROM es {join} JOIN v ON es.id_employee = v.id_employee
)
SELECT DISTINCT {out_cols} FROM esv
"""


MERGE_EXTRACTS_SQL = _merge_sql("FULL")
MERGE_COMPLETE_SQL = _merge_sql("INNER")

PREPARE_FEATURES_SQL = f"""
SELECT * REPLACE (CAST({_TRAVEL} AS BIGINT) AS frequence_deplacement),
       note_evaluation_actuelle - note_evaluation_precedente AS improvement_evaluation,
       satisfaction_employee_nature_travail * satisfaction_employee_equipe * satisfaction_employee_equilibre_pro_perso
         AS total_satisfaction,
       CASE WHEN annees_dans_l_entreprise IS NULL OR annees_dans_le_poste_actuel IS NULL OR annees_dans_l_entreprise = 0
            THEN 0.0 ELSE CAST(annees_dans_le_poste_actuel AS DOUBLE) / annees_dans_l_entreprise END AS work_mobility
FROM ({MERGE_EXTRACTS_SQL})
"""

_RANGES = {
    "age": (18, 70), "augementation_salaire_precedente": (0, 35),
    "satisfaction_employee_environnement": (1, 4), "satisfaction_employee_nature_travail": (1, 4),
    "satisfaction_employee_equipe": (1, 4), "satisfaction_employee_equilibre_pro_perso": (1, 4),
    "note_evaluation_precedente": (1, 4), "note_evaluation_actuelle": (1, 4),
    "niveau_hierarchique_poste": (1, 5), "niveau_education": (1, 5), "nb_formations_suivies": (0, 3),
    "nombre_employee_sous_responsabilite": (0, 20), "distance_domicile_travail": (0, 50),
}

RANGE_REPORT_SQL = "WITH m AS (" + MERGE_EXTRACTS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"""SELECT * FROM (SELECT '{c}' AS column_name, CAST(count(*) AS BIGINT) AS violations,
       min(CAST({c} AS DOUBLE)) AS lowest, max(CAST({c} AS DOUBLE)) AS highest
FROM m WHERE {c} < {lo} OR {c} > {hi}) WHERE violations > 0"""
    for c, (lo, hi) in _RANGES.items()
)

_MODEL = """
  SELECT feature, category, weight,
         coalesce(source_column, CASE WHEN category IS NULL THEN substr(feature, 6)
                                      ELSE substr(feature, 6, length(feature) - 5 - length(category) - 1) END) AS source_column,
         coalesce(center, 0.0) AS center, coalesce(nullif(scale, 0.0), 1.0) AS scale
  FROM model_coefficients WHERE model_version = 'lr-2025.11'
"""

# Merged rows scored with version lr-2025.11; rows keep their own id (rid) since
# employee ids may repeat or be NULL.
SCORED_MERGED_SQL = f"""
WITH rows AS (SELECT row_number() OVER () AS rid, * FROM ({PREPARE_FEATURES_SQL})),
m AS ({_MODEL}),
num_long AS (
  {"\n  UNION ALL ".join(f"SELECT rid, '{c}' AS source_column, CAST({c} AS DOUBLE) AS x FROM rows" for c in _NUMERIC_INPUTS)}
),
num AS (
  SELECT n.rid, CASE WHEN count(n.x) = count(*) THEN sum(m.weight * (n.x - m.center) / m.scale) END AS s
  FROM num_long n JOIN m ON m.source_column = n.source_column AND m.category IS NULL AND m.feature <> 'intercept'
  GROUP BY n.rid
),
txt_long AS (
  {"\n  UNION ALL ".join(f"SELECT rid, '{c}' AS source_column, {c} AS t FROM rows" for c in ["statut_marital", "departement", "poste", "domaine_etude"])}
),
cat AS (
  SELECT c.rid, coalesce(sum(m.weight), 0.0) AS s
  FROM txt_long c LEFT JOIN m ON m.source_column = c.source_column AND m.category = trim(c.t, ' 	')
  GROUP BY c.rid
),
z AS (
  SELECT num.rid, (SELECT weight FROM m WHERE feature = 'intercept') + num.s + coalesce(cat.s, 0.0) AS z
  FROM num LEFT JOIN cat USING (rid)
)
SELECT rows.id_employee, rows.a_quitte_l_entreprise, 1.0 / (1.0 + exp(-z.z)) AS probability
FROM rows JOIN z USING (rid)
"""

DASHBOARD_SCORING_REPORT_SQL = f"""
SELECT id_employee AS Employee_ID,
       CASE WHEN probability IS NULL THEN NULL WHEN probability >= 0.5::DOUBLE + 0.1::DOUBLE THEN 'High'
            WHEN probability <= 0.5::DOUBLE - 0.1::DOUBLE THEN 'Low' ELSE 'Medium' END AS Risk_Attrition,
       probability AS Attrition_Risk_Percentage,
       {_label('probability')} AS Prediction,
       CAST(coalesce(a_quitte_l_entreprise, 0) AS INTEGER) AS Label
FROM ({SCORED_MERGED_SQL})
"""

_LABELLED = f"""SELECT Attrition_Risk_Percentage AS p, Label AS y FROM ({DASHBOARD_SCORING_REPORT_SQL})
WHERE Attrition_Risk_Percentage IS NOT NULL AND Label IN (0, 1)"""


def _cells(t: str) -> str:
    return f"""SELECT {t}::DOUBLE AS threshold,
       CAST(count(*) FILTER (WHERE y = 0 AND p < {t}::DOUBLE) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE y = 0 AND p >= {t}::DOUBLE) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE y = 1 AND p < {t}::DOUBLE) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE y = 1 AND p >= {t}::DOUBLE) AS BIGINT) AS tp
FROM ({_LABELLED})"""


def _metrics(cells: str) -> str:
    return f"""SELECT threshold, tn, fp, fn, tp,
       CASE WHEN tp + tn + fp + fn = 0 THEN 0.0 ELSE (tp + tn) / (tp + tn + fp + fn)::DOUBLE END AS accuracy,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp)::DOUBLE END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn)::DOUBLE END AS recall,
       CASE WHEN tp + fp = 0 OR tp + fn = 0 OR tp = 0 THEN 0.0
            ELSE 2 * (tp / (tp + fp)::DOUBLE) * (tp / (tp + fn)::DOUBLE)
                 / ((tp / (tp + fp)::DOUBLE) + (tp / (tp + fn)::DOUBLE)) END AS f1,
       CAST(tp + fp AS BIGINT) AS flagged
FROM ({cells})"""


CONFUSION_MATRIX_SQL = _cells("0.5")

CLASSIFICATION_METRICS_SQL = (
    f"SELECT threshold, accuracy, precision, recall, f1, flagged FROM ({_metrics(CONFUSION_MATRIX_SQL)})"
)

CONFUSION_NORMALIZED_SQL = f"""
WITH c AS ({CONFUSION_MATRIX_SQL})
SELECT 0 AS actual, CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp)::DOUBLE END AS share_stay,
       CASE WHEN tn + fp = 0 THEN 0.0 ELSE fp / (tn + fp)::DOUBLE END AS share_leave FROM c
UNION ALL
SELECT 1, CASE WHEN fn + tp = 0 THEN 0.0 ELSE fn / (fn + tp)::DOUBLE END,
       CASE WHEN fn + tp = 0 THEN 0.0 ELSE tp / (fn + tp)::DOUBLE END FROM c
"""

THRESHOLD_SWEEP_SQL = f"""
WITH l AS ({_LABELLED}),
t AS (SELECT k / 100.0::DOUBLE AS threshold FROM range(0, 101) r(k)),
cells AS (
  SELECT t.threshold,
         CAST(count(*) FILTER (WHERE l.y = 0 AND l.p < t.threshold) AS BIGINT) AS tn,
         CAST(count(*) FILTER (WHERE l.y = 0 AND l.p >= t.threshold) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE l.y = 1 AND l.p < t.threshold) AS BIGINT) AS fn,
         CAST(count(*) FILTER (WHERE l.y = 1 AND l.p >= t.threshold) AS BIGINT) AS tp
  FROM t LEFT JOIN l ON TRUE GROUP BY t.threshold
)
{_metrics("SELECT * FROM cells")}
"""

AVERAGE_PRECISION_SQL = f"""
WITH l AS ({_LABELLED}),
d AS (SELECT p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM l GROUP BY p),
c AS (SELECT p, pos, sum(pos) OVER (ORDER BY p DESC) AS tp, sum(neg) OVER (ORDER BY p DESC) AS fp FROM d),
tot AS (SELECT count(*) FILTER (WHERE y = 1) AS positives, count(*) AS n FROM l)
SELECT CASE WHEN tot.positives > 0 THEN (SELECT coalesce(sum(pos * tp / (tp + fp)::DOUBLE), 0.0) FROM c) / tot.positives END
         AS average_precision,
       CAST(tot.positives AS BIGINT) AS positives, CAST(tot.n AS BIGINT) AS rows
FROM tot
"""

PREDICTION_SUMMARY_SQL = f"""
WITH r AS ({DASHBOARD_SCORING_REPORT_SQL})
SELECT 'Total Employees Processed' AS Metric, CAST(count(*) AS BIGINT) AS Value FROM r
UNION ALL SELECT 'Predicted to Leave', CAST(count(*) FILTER (WHERE Prediction = 'Leave') AS BIGINT) FROM r
UNION ALL SELECT 'Predicted to Stay', CAST(count(*) FILTER (WHERE Prediction = 'Stay') AS BIGINT) FROM r
"""

def _dup(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, 'duplicate_key' AS check_name, '{key}' AS column_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS violations
FROM (SELECT count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)"""


def _orphan(table: str, col: str, ref: str, ref_key: str) -> str:
    return f"""SELECT '{table}' AS table_name, 'orphan' AS check_name, '{col}' AS column_name,
       CAST(count(*) AS BIGINT) AS violations
FROM {table} t WHERE t.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {ref} r WHERE r.{ref_key} = t.{col})"""


def _nulls(table: str, col: str) -> str:
    return f"""SELECT '{table}' AS table_name, 'null_required' AS check_name, '{col}' AS column_name,
       CAST(count(*) FILTER (WHERE {col} IS NULL) AS BIGINT) AS violations FROM {table}"""


INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        _dup("employee_store", "id_employee"),
        _dup("model_inputs", "input_id"),
        _dup("model_outputs", "output_id"),
        _dup("prediction_traces", "trace_id"),
        _orphan("model_inputs", "id_employee", "employee_store", "id_employee"),
        _orphan("prediction_traces", "input_id", "model_inputs", "input_id"),
        _orphan("prediction_traces", "output_id", "model_outputs", "output_id"),
        _nulls("model_inputs", "id_employee"),
        _nulls("model_inputs", "features"),
        _nulls("model_outputs", "prediction_proba"),
        _nulls("model_outputs", "risk_category"),
        _nulls("model_outputs", "prediction_label"),
        _nulls("model_outputs", "log_odds"),
        _nulls("prediction_traces", "input_id"),
        _nulls("prediction_traces", "output_id"),
    ]
)

PREDICTION_LINEAGE_SQL = f"""
WITH st AS (
  SELECT id_employee, departement AS store_departement, date_ingestion FROM employee_store
  QUALIFY row_number() OVER (PARTITION BY id_employee ORDER BY date_ingestion DESC) = 1
),
inp AS (
  SELECT input_id, id_employee,
         CASE WHEN json_valid(features) AND json_type(features) = 'VARCHAR' THEN features ->> '$' ELSE features END AS doc
  FROM model_inputs
),
f AS (
  SELECT input_id, id_employee,
         CASE WHEN json_valid(doc) THEN doc ->> 'age' END AS age_text,
         CASE WHEN json_valid(doc) THEN doc ->> 'departement' END AS feature_departement
  FROM inp
)
SELECT t.trace_id, t.input_id, t.output_id, f.id_employee, t.model_version, t.prediction_source,
       o.prediction_proba, o.risk_category, o.prediction_label,
       CASE WHEN {_num('f.age_text')} = floor({_num('f.age_text')}) THEN TRY_CAST({_num('f.age_text')} AS BIGINT) END AS feature_age,
       f.feature_departement, st.store_departement, st.date_ingestion
FROM prediction_traces t
JOIN f ON f.input_id = t.input_id
JOIN model_outputs o ON o.output_id = t.output_id
JOIN st ON st.id_employee = f.id_employee
"""

# Exact attributions of current employees' log-odds: encoded value minus its
# mean over the scored employees, times the weight.
ATTRIBUTION_CTES = CURRENT_CTES + """,
scored AS (
  SELECT num.id_employee,
         1.0 / (1.0 + exp(-((SELECT weight FROM m WHERE feature = 'intercept') + num.s + coalesce(cat.s, 0.0)))) AS probability
  FROM num LEFT JOIN cat USING (id_employee) WHERE num.s IS NOT NULL
),
enc AS (
  SELECT n.id_employee, m.feature, m.weight, (n.x - m.center) / m.scale AS xj
  FROM num_long n JOIN m ON m.source_column = n.source_column AND m.category IS NULL AND m.feature <> 'intercept'
  WHERE n.id_employee IN (SELECT id_employee FROM scored)
  UNION ALL
  SELECT c.id_employee, m.feature, m.weight, CASE WHEN trim(c.t, ' 	') = m.category THEN 1.0 ELSE 0.0 END
  FROM txt_long c JOIN m ON m.source_column = c.source_column AND m.category IS NOT NULL
  WHERE c.id_employee IN (SELECT id_employee FROM scored)
),
means AS (SELECT feature, avg(xj) AS mu FROM enc GROUP BY feature),
base AS (
  SELECT (SELECT weight FROM m WHERE feature = 'intercept') + sum(w.weight * means.mu) AS base_value
  FROM (SELECT DISTINCT feature, weight FROM enc) w JOIN means USING (feature)
),
phi AS (SELECT e.id_employee, e.feature, e.weight * (e.xj - means.mu) AS phi FROM enc e JOIN means USING (feature)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id_employee ORDER BY abs(phi) DESC, feature) AS rn FROM phi
)
"""

LINEAR_SHAP_SQL = ATTRIBUTION_CTES + "SELECT phi.id_employee, phi.feature, phi.phi, base.base_value FROM phi, base"

ATTRIBUTION_TABLE_SQL = ATTRIBUTION_CTES + f"""
SELECT phi.id_employee AS Employee_ID, phi.feature AS Feature, phi.phi AS Coefficient,
       {_label('scored.probability')} AS Prediction
FROM phi JOIN scored USING (id_employee)
"""

_TITLE = (
    "list_aggregate(list_transform(range(1, length(s) + 1), lambda i: CASE WHEN upper(substr(s, i, 1)) <> lower(substr(s, i, 1)) "
    "AND (i = 1 OR upper(substr(s, i - 1, 1)) = lower(substr(s, i - 1, 1))) THEN upper(substr(s, i, 1)) "
    "ELSE lower(substr(s, i, 1)) END), 'string_agg', '')"
)

TOP_DRIVERS_SQL = ATTRIBUTION_CTES + f"""
SELECT id_employee, CAST(rn AS INTEGER) AS rank, feature,
       (SELECT {_TITLE} FROM (SELECT replace(feature, '_', ' ') AS s)) AS display_name,
       phi, CASE WHEN phi > 0 THEN 'increasing' ELSE 'decreasing' END AS direction
FROM ranked WHERE rn <= 3
"""

_ROUNDED = """(CASE WHEN phi < 0 THEN '-' ELSE '' END
  || CAST(CAST(floor(abs(phi) * 10000 + 0.5) AS BIGINT) // 10000 AS VARCHAR) || '.'
  || coalesce(nullif(rtrim(lpad(CAST(CAST(floor(abs(phi) * 10000 + 0.5) AS BIGINT) % 10000 AS VARCHAR), 4, '0'), '0'), ''), '0'))"""

TOP_FEATURE_LISTS_SQL = ATTRIBUTION_CTES + f"""
SELECT id_employee, string_agg(feature, '; ' ORDER BY rn) AS top_features,
       string_agg({_ROUNDED}, '; ' ORDER BY rn) AS top_values
FROM ranked WHERE rn <= 10 GROUP BY id_employee
"""

WATERFALL_STEPS_SQL = ATTRIBUTION_CTES + """,
steps AS (
  SELECT id_employee, CAST(rn AS INTEGER) AS step, feature, phi AS contribution FROM ranked WHERE rn <= 9
  UNION ALL
  SELECT id_employee, 10, 'remainder', coalesce(sum(phi) FILTER (WHERE rn > 9), 0.0) FROM ranked GROUP BY id_employee
)
SELECT steps.id_employee, steps.step, steps.feature, steps.contribution,
       base.base_value + sum(steps.contribution) OVER (PARTITION BY steps.id_employee ORDER BY steps.step) AS cumulative,
       base.base_value
FROM steps, base
"""

RISK_RANKING_SQL = f"""
WITH s AS (SELECT id_employee, probability FROM ({SCORED_CURRENT_SQL}) WHERE probability IS NOT NULL),
k AS (SELECT *, CAST(floor(1000 * probability + 0.5) AS BIGINT) AS k FROM s)
SELECT CAST(row_number() OVER (ORDER BY probability DESC, id_employee) AS INTEGER) AS rank, id_employee, probability,
       CAST(k // 10 AS VARCHAR) || '.' || CAST(k % 10 AS VARCHAR) || '%' AS risk_percent,
       {_band_buffered('probability')} AS risk_category, {_label('probability')} AS prediction
FROM k
"""

SCORE_CURRENT_EMPLOYEES_SQL = f"""
SELECT l.id_employee, l.probability, l.prediction, b.risk_category, o.log_odds, msg.message
FROM ({PREDICT_LABEL_SQL}) l
JOIN ({RISK_BAND_BUFFERED_SQL}) b USING (id_employee)
JOIN ({LOG_ODDS_SQL}) o USING (id_employee)
JOIN ({PREDICTION_MESSAGE_SQL}) msg USING (id_employee)
"""

_REQUEST_FIELDS = [
    "id_employee", "eval_number", "code_sondage", "age", "genre", "statut_marital", "ayant_enfants", "departement",
    "poste", "domaine_etude", "frequence_deplacement", "heures_supplementaires", "revenu_mensuel",
    "augementation_salaire_precedente", "satisfaction_employee_environnement", "satisfaction_employee_nature_travail",
    "satisfaction_employee_equipe", "satisfaction_employee_equilibre_pro_perso", "note_evaluation_precedente",
    "note_evaluation_actuelle", "niveau_hierarchique_poste", "niveau_education", "nb_formations_suivies",
    "nombre_employee_sous_responsabilite", "distance_domicile_travail", "nombre_heures_travailless",
    "nombre_experiences_precedentes", "nombre_participation_pee", "annee_experience_totale", "annees_dans_l_entreprise",
    "annees_dans_le_poste_actuel", "annees_depuis_la_derniere_promotion", "annes_sous_responsable_actuel",
]
_SPELLINGS = {
    "heures_supplementaires": ["heure_supplementaires", "heures_supplementaires", "heures_supplémentaires"],
    "augementation_salaire_precedente": ["augementation_salaire_precedente", "augmentation_salaire_precedente"],
    "annes_sous_responsable_actuel": ["annes_sous_responsable_actuel", "annees_sous_responsable_actuel"],
}
_TEXT_FIELDS = {"eval_number", "code_sondage", "genre", "statut_marital", "departement", "poste", "domaine_etude",
                "frequence_deplacement", "heures_supplementaires"}
_DECIMAL_FIELDS = {"revenu_mensuel", "augementation_salaire_precedente"}
_OPTIONAL = {"eval_number", "code_sondage", "ayant_enfants", "nombre_heures_travailless"}
_BOUNDS = {
    "age": (18, 70), "augementation_salaire_precedente": (0, 35), "satisfaction_employee_environnement": (1, 4),
    "satisfaction_employee_nature_travail": (1, 4), "satisfaction_employee_equipe": (1, 4),
    "satisfaction_employee_equilibre_pro_perso": (1, 4), "note_evaluation_precedente": (1, 4),
    "note_evaluation_actuelle": (1, 4), "niveau_hierarchique_poste": (1, 5), "niveau_education": (1, 5),
    "nb_formations_suivies": (0, 3), "nombre_employee_sous_responsabilite": (0, 20), "distance_domicile_travail": (0, 50),
}


def _path(spelling: str) -> str:
    return "'$.\"" + spelling + "\"'"


def _field(f: str, what: str) -> str:
    """Text (``what='text'``) or JSON type (``what='type'``) of the first spelling present."""
    parts = []
    for sp in _SPELLINGS.get(f, [f]):
        value = f"record ->> {_path(sp)}" if what == "text" else f"json_type(record, {_path(sp)})"
        parts.append(f"WHEN is_obj AND json_exists(record, {_path(sp)}) THEN {value}")
    return "CASE " + " ".join(parts) + " END"


def _field_error(f: str) -> str:
    t, ty = f"{f}__x", f"{f}__ty"
    if f in _TEXT_FIELDS:
        bad = f"{ty} IS DISTINCT FROM 'VARCHAR'"
    elif f == "ayant_enfants":
        bad = f"NOT ({ty} = 'VARCHAR' OR ({ty} IN ('BIGINT', 'UBIGINT') AND regexp_full_match({t}, '-?[0-9]+')))"
    else:
        n = _num(t)
        ok = f"{n} IS NOT NULL" + (f" AND {n} = floor({n})" if f not in _DECIMAL_FIELDS else "")
        lo, hi = _BOUNDS.get(f, (0, None))
        ok += f" AND {n} >= {lo}" + (f" AND {n} <= {hi}" if hi is not None else "")
        bad = f"NOT coalesce({ok}, FALSE)"
    if f in _OPTIONAL:
        return f"({t} IS NOT NULL AND {bad})"
    return f"({t} IS NULL OR {bad})"


VALIDATE_RECORDS_SQL = (
    "WITH d AS (SELECT batch_id, position, record, "
    "coalesce(json_valid(record) AND json_type(record) = 'OBJECT', FALSE) AS is_obj FROM score_requests "
    "QUALIFY row_number() OVER (PARTITION BY batch_id, position ORDER BY received_at) = 1),\n"
    "f AS (SELECT batch_id, position, "
    + ", ".join(f"{_field(f, 'text')} AS {f}__x, {_field(f, 'type')} AS {f}__ty" for f in _REQUEST_FIELDS)
    + " FROM d),\n"
    "e AS (SELECT batch_id, position, list_filter(list_value("
    + ", ".join(f"CASE WHEN {_field_error(f)} THEN '{f}' END" for f in sorted(_REQUEST_FIELDS))
    + "), lambda x: x IS NOT NULL) AS errors FROM f)\n"
    "SELECT batch_id, position, len(errors) = 0 AS valid, errors FROM e"
)

_SERVING_LONGS = [
    "age", "genre", "revenu_mensuel", "nombre_experiences_precedentes", "annee_experience_totale",
    "annees_dans_l_entreprise", "annees_dans_le_poste_actuel", "nombre_participation_pee", "nb_formations_suivies",
    "nombre_employee_sous_responsabilite", "distance_domicile_travail", "niveau_education", "frequence_deplacement",
    "annees_depuis_la_derniere_promotion", "annes_sous_responsable_actuel", "satisfaction_employee_environnement",
    "note_evaluation_precedente", "niveau_hierarchique_poste", "satisfaction_employee_nature_travail",
    "satisfaction_employee_equipe", "satisfaction_employee_equilibre_pro_perso", "note_evaluation_actuelle",
    "heures_supplementaires",
]
_SERVING_TEXTS = ["statut_marital", "departement", "poste", "domaine_etude"]


def _whole(text: str) -> str:
    n = _num(text)
    return f"(CASE WHEN {n} = floor({n}) THEN TRY_CAST({n} AS BIGINT) END)"


def _serving_value(f: str) -> str:
    t = f"{f}__x"
    if f == "genre":
        return (f"CAST(CASE WHEN lower(trim({t}, ' 	')) IN ('m', 'homme', 'male') THEN 1 "
                f"WHEN lower(trim({t}, ' 	')) IN ('f', 'femme', 'female') THEN 0 END AS BIGINT)")
    if f == "heures_supplementaires":
        return (f"CAST(CASE WHEN lower(trim({t}, ' 	')) IN ('oui', 'yes', 'true') THEN 1 "
                f"WHEN lower(trim({t}, ' 	')) IN ('non', 'no', 'false') THEN 0 END AS BIGINT)")
    if f == "frequence_deplacement":
        return "CAST(" + _TRAVEL.replace("frequence_deplacement", t) + " AS BIGINT)"
    return _long(t)


_CLEAN_RAW_SELECT = (
    "batch_id, position, coalesce({rid}, {eid}) AS id_employee, ".format(rid=_whole("id_employee__x"), eid=_key("eval_number__x"))
    + ", ".join(f"{_serving_value(f)} AS {f}" for f in _SERVING_LONGS)
    + ", " + _num("replace(replace(augementation_salaire_precedente__x, '%', ''), ',', '.')")
    + " AS augementation_salaire_precedente, "
    + ", ".join(f"CASE WHEN {c}__ty = 'VARCHAR' THEN trim({c}__x, ' 	') END AS {c}" for c in _SERVING_TEXTS)
)

_PARSED_REQUESTS = (
    "WITH d AS (SELECT batch_id, position, record, "
    "coalesce(json_valid(record) AND json_type(record) = 'OBJECT', FALSE) AS is_obj FROM score_requests "
    "QUALIFY row_number() OVER (PARTITION BY batch_id, position ORDER BY received_at) = 1),\n"
    "f AS (SELECT batch_id, position, "
    + ", ".join(f"{_field(f, 'text')} AS {f}__x, {_field(f, 'type')} AS {f}__ty" for f in _REQUEST_FIELDS)
    + " FROM d)\n"
)

CLEAN_RAW_INPUT_SQL = _PARSED_REQUESTS + f"SELECT {_CLEAN_RAW_SELECT} FROM f"

ENFORCE_SCHEMA_SQL = f"""
WITH c AS ({CLEAN_RAW_INPUT_SQL})
SELECT batch_id, position, id_employee, {", ".join(_SERVING_LONGS)}, augementation_salaire_precedente,
       note_evaluation_actuelle - note_evaluation_precedente AS improvement_evaluation,
       satisfaction_employee_nature_travail * satisfaction_employee_equipe * satisfaction_employee_equilibre_pro_perso
         AS total_satisfaction,
       CASE WHEN annees_dans_l_entreprise IS NULL OR annees_dans_le_poste_actuel IS NULL OR annees_dans_l_entreprise = 0
            THEN 0.0 ELSE CAST(annees_dans_le_poste_actuel AS DOUBLE) / annees_dans_l_entreprise END AS work_mobility,
       {", ".join(f"coalesce({c}, 'Unknown') AS {c}" for c in _SERVING_TEXTS)}
FROM c
"""

FILL_MISSING_IDS_SQL = _PARSED_REQUESTS + f""",
o AS (SELECT batch_id, position, {_whole("id_employee__x")} AS own FROM f)
SELECT batch_id, position,
       CASE WHEN own IS NOT NULL THEN own
            WHEN (SELECT count(own) FROM o) = 0 THEN row_number() OVER (ORDER BY batch_id, position)
            ELSE -1 END AS id_employee,
       own IS NULL AS filled
FROM o
"""

_KNOWN_KEYS = sorted({sp for f in _REQUEST_FIELDS for sp in _SPELLINGS.get(f, [f])})

READ_REQUESTS_SQL = (
    "WITH d AS (SELECT batch_id, position, received_at, source, record, "
    "coalesce(json_valid(record) AND json_type(record) = 'OBJECT', FALSE) AS is_obj FROM score_requests "
    "QUALIFY row_number() OVER (PARTITION BY batch_id, position ORDER BY received_at) = 1)\n"
    "SELECT batch_id, position, received_at, source, "
    + ", ".join(f"{_field(f, 'text')} AS {f}" for f in _REQUEST_FIELDS)
    + ", CASE WHEN is_obj THEN list_sort(list_filter(json_keys(record), lambda k: NOT list_contains(["
    + ", ".join(f"'{k}'" for k in _KNOWN_KEYS)
    + "], k))) ELSE ['<unparsable>'] END AS unknown_fields FROM d"
)


def _renamed(f: str) -> str:
    others = [s for s in _SPELLINGS[f] if s != f]
    return (f"(is_obj AND NOT json_exists(record, {_path(f)}) AND ("
            + " OR ".join(f"json_exists(record, {_path(o)})" for o in others) + "))")


HARMONIZE_COLUMNS_SQL = (
    "WITH d AS (SELECT batch_id, position, record, "
    "coalesce(json_valid(record) AND json_type(record) = 'OBJECT', FALSE) AS is_obj FROM score_requests "
    "QUALIFY row_number() OVER (PARTITION BY batch_id, position ORDER BY received_at) = 1)\n"
    "SELECT batch_id, position, "
    + ", ".join(f"{_field(f, 'text')} AS {f}" for f in _SPELLINGS)
    + ", " + " OR ".join(_renamed(f) for f in _SPELLINGS) + " AS renamed FROM d"
)

def _profile(table: str, key: str) -> str:
    k = f"trim({key}, ' 	')"
    return f"""SELECT '{table}' AS extract, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE {key} IS NULL OR {k} = '') AS BIGINT) AS key_nulls,
       CAST(count(DISTINCT CASE WHEN {k} <> '' THEN {k} END) AS BIGINT) AS distinct_keys,
       CAST((SELECT count(*) FROM (DESCRIBE {table})) AS INTEGER) AS columns
FROM {table}"""


INGEST_EXTRACTS_SQL = "\nUNION ALL\n".join(
    [_profile("extrait_eval", "eval_number"), _profile("extrait_sirh", "id_employee"),
     _profile("extrait_sondage", "code_sondage")]
)

MODEL_ROUNDTRIP_SQL = """
WITH c AS (
  SELECT model_version, category,
         coalesce(source_column, CASE WHEN category IS NULL THEN substr(feature, 6)
                                      ELSE substr(feature, 6, length(feature) - 5 - length(category) - 1) END) AS input_column
  FROM model_coefficients WHERE feature <> 'intercept'
)
SELECT model_version, input_column,
       CASE WHEN count(category) > 0 THEN 'categorical' ELSE 'numeric' END AS role,
       CAST(count(*) AS INTEGER) AS n_encoded, TRUE AS weights_equal
FROM c GROUP BY model_version, input_column
"""

FIT_ROWS_SQL = (
    f"SELECT * REPLACE (CAST(coalesce(a_quitte_l_entreprise, 0) AS INTEGER) AS a_quitte_l_entreprise) "
    f"FROM ({PREPARE_FEATURES_SQL}) WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in _NUMERIC_INPUTS)
)

STANDARD_SCALE_SQL = f"WITH f AS ({FIT_ROWS_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT 'num__{c}' AS feature, avg(CAST({c} AS DOUBLE)) AS mean, "
    f"coalesce(nullif(stddev_pop(CAST({c} AS DOUBLE)), 0.0), 1.0) AS scale FROM f"
    for c in _NUMERIC_INPUTS
)

ONE_HOT_ENCODE_SQL = f"""
WITH f AS ({FIT_ROWS_SQL}),
v AS (
  {"\n  UNION ALL ".join(f"SELECT '{c}' AS column_name, coalesce({c}, 'Unknown') AS category FROM f" for c in _SERVING_TEXTS)}
),
g AS (SELECT column_name, category, CAST(count(*) AS BIGINT) AS rows FROM v GROUP BY ALL)
SELECT column_name, category, 'cat__' || column_name || '_' || category AS feature,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY category) - 1 AS INTEGER) AS position, rows
FROM g
"""

CLASS_WEIGHTS_SQL = f"""
WITH f AS ({FIT_ROWS_SQL})
SELECT a_quitte_l_entreprise AS label, CAST(count(*) AS BIGINT) AS rows,
       (SELECT count(*) FROM f) / (2.0 * count(*)) AS weight
FROM f GROUP BY a_quitte_l_entreprise
"""

ALIGN_TO_MODEL_SQL = f"""
SELECT {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _NUMERIC_INPUTS)},
       {", ".join(f"coalesce(CAST({c} AS VARCHAR), 'Unknown') AS {c}" for c in _SERVING_TEXTS)}
FROM ({PREPARE_FEATURES_SQL})
"""

_LEFT = f"""SELECT {_key('code_sondage')} AS id_employee, max(CASE WHEN {_TARGET} = 1 THEN 1 ELSE 0 END) AS has_left
  FROM extrait_sondage GROUP BY 1 HAVING {_key('code_sondage')} IS NOT NULL"""

PREDICTION_OUTCOMES_SQL = f"""
WITH survey AS ({_LEFT}),
last AS (
  SELECT t.model_version, i.id_employee, o.prediction_label = 'Leave' AS leave, o.prediction_proba AS p
  FROM prediction_traces t JOIN model_inputs i USING (input_id) JOIN model_outputs o USING (output_id)
  QUALIFY row_number() OVER (PARTITION BY t.model_version, i.id_employee ORDER BY t.created_at DESC, t.trace_id DESC) = 1
),
cells AS (
  SELECT model_version, count(*) AS employees, count(*) FILTER (has_left IS NULL) AS unknown,
         count(*) FILTER (NOT leave AND has_left = 0) AS tn, count(*) FILTER (leave AND has_left = 0) AS fp,
         count(*) FILTER (NOT leave AND has_left = 1) AS fn, count(*) FILTER (leave AND has_left = 1) AS tp,
         avg(p) FILTER (has_left IS NOT NULL) AS mean_probability, CAST(avg(has_left) AS DOUBLE) AS leave_rate
  FROM last LEFT JOIN survey USING (id_employee) GROUP BY model_version
)
SELECT model_version, employees, unknown, tn, fp, fn, tp, coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall, mean_probability, leave_rate FROM cells
"""

ERASE_FORMER_EMPLOYEES_SQL = f"""
WITH gone AS (SELECT id_employee FROM ({_LEFT}) WHERE has_left = 1),
i AS (SELECT input_id, id_employee IN (FROM gone) AS removed FROM model_inputs),
t AS (SELECT output_id, coalesce(i.removed, false) AS removed FROM prediction_traces LEFT JOIN i USING (input_id)),
o AS (SELECT coalesce((SELECT bool_and(t.removed) FROM t WHERE t.output_id = m.output_id), false) AS removed FROM model_outputs m),
counts AS (
  SELECT 'employee_store' AS table_name, id_employee IN (FROM gone) AS removed FROM employee_store
  UNION ALL SELECT 'model_inputs', removed FROM i UNION ALL SELECT 'model_outputs', removed FROM o
  UNION ALL SELECT 'prediction_traces', removed FROM t
)
SELECT table_name, count(*) AS rows_before, count(*) FILTER (removed) AS rows_removed, count(*) FILTER (NOT removed) AS rows_after
FROM counts GROUP BY table_name
"""

_FACTORS = sorted({*_EVAL_OUT, *_SIRH_OUT, *_SONDAGE_OUT} - {"id_employee", "a_quitte_l_entreprise"})
_TEXT_FACTORS = {"statut_marital", "departement", "poste", "domaine_etude", "frequence_deplacement"}

TURNOVER_SEGMENTS_SQL = f"""
WITH people AS (SELECT *, row_number() OVER () AS r FROM ({MERGE_EXTRACTS_SQL}) WHERE a_quitte_l_entreprise IS NOT NULL),
numbers AS (
  {" UNION ALL ".join(f"SELECT r, '{c}' AS factor, CAST({c} AS DOUBLE) AS x FROM people" for c in _FACTORS if c not in _TEXT_FACTORS)}
),
upto AS (SELECT factor, x, sum(count(*)) OVER (PARTITION BY factor ORDER BY x) AS n, sum(count(*)) OVER (PARTITION BY factor) AS whole
         FROM numbers WHERE x IS NOT NULL GROUP BY factor, x),
cuts AS (SELECT factor, i, min(x) AS cut FROM upto, range(1, 10) t(i) WHERE 10 * n >= i * whole GROUP BY factor, i),
tenths AS (SELECT factor, x, 1 + count(*) FILTER (cut < x) AS tenth FROM (SELECT DISTINCT factor, x FROM numbers) JOIN cuts USING (factor) GROUP BY factor, x),
grouped AS (
  SELECT r, factor, CASE WHEN x IS NULL THEN 'unknown' ELSE CAST(tenth AS VARCHAR) END AS g FROM numbers LEFT JOIN tenths USING (factor, x)
  UNION ALL
  {" UNION ALL ".join(f"SELECT r, '{c}', coalesce(nullif(nfc_normalize(lower(trim({c}, ' 	'))), ''), 'unknown') FROM people" for c in sorted(_TEXT_FACTORS))}
),
members AS (SELECT grouped.*, CASE WHEN a_quitte_l_entreprise = 1 THEN 1 ELSE 0 END AS gone FROM grouped JOIN people USING (r)),
segments AS (
  SELECT factor AS factor_a, g AS group_a, NULL AS factor_b, NULL AS group_b, gone FROM members
  UNION ALL
  SELECT a.factor, a.g, b.factor, b.g, a.gone FROM members a JOIN members b ON a.r = b.r AND a.factor < b.factor
)
SELECT factor_a, group_a, factor_b, group_b, count(*) AS employees, CAST(sum(gone) AS BIGINT) AS leavers, avg(gone) AS leave_rate,
       avg(gone) / nullif((SELECT avg(CASE WHEN a_quitte_l_entreprise = 1 THEN 1 ELSE 0 END) FROM people), 0) AS lift
FROM segments GROUP BY ALL
"""

ORACLE_SQL: dict[str, str] = {
    "prediction_outcomes": PREDICTION_OUTCOMES_SQL,
    "erase_former_employees": ERASE_FORMER_EMPLOYEES_SQL,
    "turnover_segments": TURNOVER_SEGMENTS_SQL,
    "standard_scale": STANDARD_SCALE_SQL,
    "one_hot_encode": ONE_HOT_ENCODE_SQL,
    "class_weights": CLASS_WEIGHTS_SQL,
    "align_to_model": ALIGN_TO_MODEL_SQL,
    "ingest_extracts": INGEST_EXTRACTS_SQL,
    "model_roundtrip": MODEL_ROUNDTRIP_SQL,
    "read_requests": READ_REQUESTS_SQL,
    "harmonize_columns": HARMONIZE_COLUMNS_SQL,
    "clean_raw_input": CLEAN_RAW_INPUT_SQL,
    "enforce_schema": ENFORCE_SCHEMA_SQL,
    "fill_missing_ids": FILL_MISSING_IDS_SQL,
    "validate_records": VALIDATE_RECORDS_SQL,
    "risk_ranking": RISK_RANKING_SQL,
    "score_current_employees": SCORE_CURRENT_EMPLOYEES_SQL,
    "linear_shap": LINEAR_SHAP_SQL,
    "attribution_table": ATTRIBUTION_TABLE_SQL,
    "top_drivers": TOP_DRIVERS_SQL,
    "top_feature_lists": TOP_FEATURE_LISTS_SQL,
    "waterfall_steps": WATERFALL_STEPS_SQL,
    "integrity_report": INTEGRITY_REPORT_SQL,
    "prediction_lineage": PREDICTION_LINEAGE_SQL,
    "dashboard_scoring_report": DASHBOARD_SCORING_REPORT_SQL,
    "confusion_matrix": CONFUSION_MATRIX_SQL,
    "classification_metrics": CLASSIFICATION_METRICS_SQL,
    "confusion_normalized": CONFUSION_NORMALIZED_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "average_precision": AVERAGE_PRECISION_SQL,
    "prediction_summary": PREDICTION_SUMMARY_SQL,
    "merge_extracts": MERGE_EXTRACTS_SQL,
    "merge_complete": MERGE_COMPLETE_SQL,
    "prepare_features": PREPARE_FEATURES_SQL,
    "range_report": RANGE_REPORT_SQL,
    "predict_label": PREDICT_LABEL_SQL,
    "risk_band_buffered": RISK_BAND_BUFFERED_SQL,
    "risk_band_symmetric": RISK_BAND_SYMMETRIC_SQL,
    "risk_band_fixed": RISK_BAND_FIXED_SQL,
    "log_odds": LOG_ODDS_SQL,
    "prediction_message": PREDICTION_MESSAGE_SQL,
    "risk_distribution": RISK_DISTRIBUTION_SQL,
    "clean_eval_extract": CLEAN_EVAL_EXTRACT_SQL,
    "clean_sirh_extract": CLEAN_SIRH_EXTRACT_SQL,
    "clean_sondage_extract": CLEAN_SONDAGE_EXTRACT_SQL,
    "encode_target": ENCODE_TARGET_SQL,
    "encode_travel": ENCODE_TRAVEL_SQL,
    "improvement_evaluation": IMPROVEMENT_EVALUATION_SQL,
    "total_satisfaction": TOTAL_SATISFACTION_SQL,
    "work_mobility": WORK_MOBILITY_SQL,
    "drop_unused": DROP_UNUSED_SQL,
    "normalize_missing": NORMALIZE_MISSING_SQL,
    "employee_history": EMPLOYEE_HISTORY_SQL,
    "dedupe_rows": DEDUPE_ROWS_SQL,
    "derive_keys": DERIVE_KEYS_SQL,
    "encode_gender": ENCODE_GENDER_SQL,
    "encode_overtime": ENCODE_OVERTIME_SQL,
    "encode_children": ENCODE_CHILDREN_SQL,
    "parse_percent": PARSE_PERCENT_SQL,
    "latest_employee_rows": LATEST_EMPLOYEE_ROWS_SQL,
    "predict_proba": PREDICT_PROBA_SQL,
}
