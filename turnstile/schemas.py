"""Column lists, types, bounds and vocabularies of the HR data layout."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw extracts: every column arrives as text.
EVAL_COLUMNS = [
    "eval_number",
    "satisfaction_employee_environnement",
    "note_evaluation_precedente",
    "niveau_hierarchique_poste",
    "satisfaction_employee_nature_travail",
    "satisfaction_employee_equipe",
    "satisfaction_employee_equilibre_pro_perso",
    "note_evaluation_actuelle",
    "heure_supplementaires",
    "augementation_salaire_precedente",
]
SIRH_COLUMNS = [
    "id_employee",
    "age",
    "genre",
    "revenu_mensuel",
    "statut_marital",
    "departement",
    "poste",
    "nombre_experiences_precedentes",
    "nombre_heures_travailless",
    "annee_experience_totale",
    "annees_dans_l_entreprise",
    "annees_dans_le_poste_actuel",
]
SONDAGE_COLUMNS = [
    "code_sondage",
    "a_quitte_l_entreprise",
    "nombre_participation_pee",
    "nb_formations_suivies",
    "nombre_employee_sous_responsabilite",
    "distance_domicile_travail",
    "niveau_education",
    "domaine_etude",
    "ayant_enfants",
    "frequence_deplacement",
    "annees_depuis_la_derniere_promotion",
    "annes_sous_responsable_actuel",
]
EXTRACT_KEYS = {
    "extrait_eval": "eval_number",
    "extrait_sirh": "id_employee",
    "extrait_sondage": "code_sondage",
}
EXTRACT_COLUMNS = {
    "extrait_eval": EVAL_COLUMNS,
    "extrait_sirh": SIRH_COLUMNS,
    "extrait_sondage": SONDAGE_COLUMNS,
}

# Spellings seen for the same extract column, first match wins.
EXTRACT_SPELLINGS = {
    "heures_supplementaires": ["heure_supplementaires", "heures_supplementaires", "heures_supplémentaires"],
    "augementation_salaire_precedente": ["augementation_salaire_precedente", "augmentation_salaire_precedente"],
    "annes_sous_responsable_actuel": ["annes_sous_responsable_actuel", "annees_sous_responsable_actuel"],
}


def text_schema(columns: list[str]) -> T.StructType:
    """Declared all-text schema of a raw extract."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


# Cleaned extracts: typed columns, in output order.
EVAL_RATINGS = [
    "satisfaction_employee_environnement",
    "note_evaluation_precedente",
    "niveau_hierarchique_poste",
    "satisfaction_employee_nature_travail",
    "satisfaction_employee_equipe",
    "satisfaction_employee_equilibre_pro_perso",
    "note_evaluation_actuelle",
]
SIRH_LONGS = [
    "age",
    "nombre_experiences_precedentes",
    "annee_experience_totale",
    "annees_dans_l_entreprise",
    "annees_dans_le_poste_actuel",
]
SIRH_TEXTS = ["statut_marital", "departement", "poste"]
SONDAGE_LONGS = [
    "nombre_participation_pee",
    "nb_formations_suivies",
    "nombre_employee_sous_responsabilite",
    "distance_domicile_travail",
    "niveau_education",
    "annees_depuis_la_derniere_promotion",
    "annes_sous_responsable_actuel",
]
SONDAGE_TEXTS = ["domaine_etude", "ayant_enfants", "frequence_deplacement"]

CLEAN_EVAL_SCHEMA = T.StructType(
    [T.StructField("id_employee", T.LongType())]
    + [T.StructField(c, T.LongType()) for c in EVAL_RATINGS]
    + [
        T.StructField("heures_supplementaires", T.LongType()),
        T.StructField("augementation_salaire_precedente", T.DoubleType()),
    ]
)
CLEAN_SIRH_SCHEMA = T.StructType(
    [
        T.StructField("id_employee", T.LongType()),
        T.StructField("age", T.LongType()),
        T.StructField("genre", T.LongType()),
        T.StructField("revenu_mensuel", T.DoubleType()),
        T.StructField("statut_marital", T.StringType()),
        T.StructField("departement", T.StringType()),
        T.StructField("poste", T.StringType()),
        T.StructField("nombre_experiences_precedentes", T.LongType()),
        T.StructField("annee_experience_totale", T.LongType()),
        T.StructField("annees_dans_l_entreprise", T.LongType()),
        T.StructField("annees_dans_le_poste_actuel", T.LongType()),
    ]
)
CLEAN_SONDAGE_SCHEMA = T.StructType(
    [
        T.StructField("id_employee", T.LongType()),
        T.StructField("a_quitte_l_entreprise", T.IntegerType()),
    ]
    + [T.StructField(c, T.LongType()) for c in SONDAGE_LONGS[:5]]
    + [T.StructField(c, T.StringType()) for c in SONDAGE_TEXTS]
    + [T.StructField(c, T.LongType()) for c in SONDAGE_LONGS[5:]]
)

LABEL = "a_quitte_l_entreprise"
CATEGORICALS = ["statut_marital", "departement", "poste", "domaine_etude"]

# The 27 numeric model inputs, in serving order.
NUMERIC_INPUTS = [
    "age",
    "genre",
    "revenu_mensuel",
    "nombre_experiences_precedentes",
    "annee_experience_totale",
    "annees_dans_l_entreprise",
    "annees_dans_le_poste_actuel",
    "nombre_participation_pee",
    "nb_formations_suivies",
    "nombre_employee_sous_responsabilite",
    "distance_domicile_travail",
    "niveau_education",
    "frequence_deplacement",
    "annees_depuis_la_derniere_promotion",
    "annes_sous_responsable_actuel",
    "satisfaction_employee_environnement",
    "note_evaluation_precedente",
    "niveau_hierarchique_poste",
    "satisfaction_employee_nature_travail",
    "satisfaction_employee_equipe",
    "satisfaction_employee_equilibre_pro_perso",
    "note_evaluation_actuelle",
    "heures_supplementaires",
    "augementation_salaire_precedente",
    "improvement_evaluation",
    "total_satisfaction",
    "work_mobility",
]
DERIVED = ["improvement_evaluation", "total_satisfaction", "work_mobility"]

# Fixed serving schema: id, 27 numeric inputs, 4 categoricals.
SERVING_DOUBLES = {"augementation_salaire_precedente", "work_mobility"}
SERVING_SCHEMA = T.StructType(
    [T.StructField("id_employee", T.LongType())]
    + [
        T.StructField(c, T.DoubleType() if c in SERVING_DOUBLES else T.LongType())
        for c in NUMERIC_INPUTS
    ]
    + [T.StructField(c, T.StringType()) for c in CATEGORICALS]
)

# Request record: 33 fields under their canonical names, and accepted spellings
# of three of them in lookup order.
REQUEST_FIELDS = [
    "id_employee",
    "eval_number",
    "code_sondage",
    "age",
    "genre",
    "statut_marital",
    "ayant_enfants",
    "departement",
    "poste",
    "domaine_etude",
    "frequence_deplacement",
    "heures_supplementaires",
    "revenu_mensuel",
    "augementation_salaire_precedente",
    "satisfaction_employee_environnement",
    "satisfaction_employee_nature_travail",
    "satisfaction_employee_equipe",
    "satisfaction_employee_equilibre_pro_perso",
    "note_evaluation_precedente",
    "note_evaluation_actuelle",
    "niveau_hierarchique_poste",
    "niveau_education",
    "nb_formations_suivies",
    "nombre_employee_sous_responsabilite",
    "distance_domicile_travail",
    "nombre_heures_travailless",
    "nombre_experiences_precedentes",
    "nombre_participation_pee",
    "annee_experience_totale",
    "annees_dans_l_entreprise",
    "annees_dans_le_poste_actuel",
    "annees_depuis_la_derniere_promotion",
    "annes_sous_responsable_actuel",
]
# Canonical field -> spellings accepted in a record, first found wins.
FIELD_SPELLINGS = {
    "heures_supplementaires": [
        "heure_supplementaires",
        "heures_supplementaires",
        "heures_supplémentaires",
    ],
    "augementation_salaire_precedente": [
        "augementation_salaire_precedente",
        "augmentation_salaire_precedente",
    ],
    "annes_sous_responsable_actuel": [
        "annes_sous_responsable_actuel",
        "annees_sous_responsable_actuel",
    ],
}
# Name a field carries in the request schema (and in the audit payload).
REQUEST_SCHEMA_NAME = {f: FIELD_SPELLINGS.get(f, [f])[0] for f in REQUEST_FIELDS}
ALL_SPELLINGS = sorted({s for f in REQUEST_FIELDS for s in FIELD_SPELLINGS.get(f, [f])})

OPTIONAL_FIELDS = {"eval_number", "code_sondage", "ayant_enfants", "nombre_heures_travailless"}
TEXT_FIELDS = [
    "eval_number",
    "code_sondage",
    "genre",
    "statut_marital",
    "departement",
    "poste",
    "domaine_etude",
    "frequence_deplacement",
    "heures_supplementaires",
]
DECIMAL_FIELDS = ["revenu_mensuel", "augementation_salaire_precedente"]
LONG_FIELDS = [
    f
    for f in REQUEST_FIELDS
    if f not in TEXT_FIELDS and f not in DECIMAL_FIELDS and f != "ayant_enfants"
]

# Inclusive bounds of request fields (None: unbounded on that side).
FIELD_BOUNDS = {
    "id_employee": (0, None),
    "age": (18, 70),
    "revenu_mensuel": (0, None),
    "augementation_salaire_precedente": (0, 35),
    "satisfaction_employee_environnement": (1, 4),
    "satisfaction_employee_nature_travail": (1, 4),
    "satisfaction_employee_equipe": (1, 4),
    "satisfaction_employee_equilibre_pro_perso": (1, 4),
    "note_evaluation_precedente": (1, 4),
    "note_evaluation_actuelle": (1, 4),
    "niveau_hierarchique_poste": (1, 5),
    "niveau_education": (1, 5),
    "nb_formations_suivies": (0, 3),
    "nombre_employee_sous_responsabilite": (0, 20),
    "distance_domicile_travail": (0, 50),
    "nombre_heures_travailless": (0, None),
    "nombre_experiences_precedentes": (0, None),
    "nombre_participation_pee": (0, None),
    "annee_experience_totale": (0, None),
    "annees_dans_l_entreprise": (0, None),
    "annees_dans_le_poste_actuel": (0, None),
    "annees_depuis_la_derniere_promotion": (0, None),
    "annes_sous_responsable_actuel": (0, None),
}

# Ranges checked on merged employee tables (a subset of the request bounds).
RANGE_CHECKS = {
    "age": (18, 70),
    "augementation_salaire_precedente": (0, 35),
    "satisfaction_employee_environnement": (1, 4),
    "satisfaction_employee_nature_travail": (1, 4),
    "satisfaction_employee_equipe": (1, 4),
    "satisfaction_employee_equilibre_pro_perso": (1, 4),
    "note_evaluation_precedente": (1, 4),
    "note_evaluation_actuelle": (1, 4),
    "niveau_hierarchique_poste": (1, 5),
    "niveau_education": (1, 5),
    "nb_formations_suivies": (0, 3),
    "nombre_employee_sous_responsabilite": (0, 20),
    "distance_domicile_travail": (0, 50),
}

# Stored employee table: key, 34 attributes, ingestion stamp.
STORE_SCHEMA = T.StructType(
    [
        T.StructField("id_employee", T.LongType()),
        T.StructField("age", T.LongType()),
        T.StructField("genre", T.LongType()),
        T.StructField("revenu_mensuel", T.DoubleType()),
        T.StructField("statut_marital", T.StringType()),
        T.StructField("departement", T.StringType()),
        T.StructField("poste", T.StringType()),
        T.StructField("nombre_experiences_precedentes", T.LongType()),
        T.StructField("annee_experience_totale", T.LongType()),
        T.StructField("annees_dans_l_entreprise", T.DoubleType()),
        T.StructField("annees_dans_le_poste_actuel", T.DoubleType()),
        T.StructField("nombre_participation_pee", T.LongType()),
        T.StructField("nb_formations_suivies", T.LongType()),
        T.StructField("nombre_employee_sous_responsabilite", T.LongType()),
        T.StructField("distance_domicile_travail", T.LongType()),
        T.StructField("niveau_education", T.LongType()),
        T.StructField("domaine_etude", T.StringType()),
        T.StructField("ayant_enfants", T.LongType()),
        T.StructField("frequence_deplacement", T.StringType()),
        T.StructField("annees_depuis_la_derniere_promotion", T.LongType()),
        T.StructField("annes_sous_responsable_actuel", T.LongType()),
        T.StructField("satisfaction_employee_environnement", T.DoubleType()),
        T.StructField("note_evaluation_precedente", T.DoubleType()),
        T.StructField("niveau_hierarchique_poste", T.DoubleType()),
        T.StructField("satisfaction_employee_nature_travail", T.DoubleType()),
        T.StructField("satisfaction_employee_equipe", T.DoubleType()),
        T.StructField("satisfaction_employee_equilibre_pro_perso", T.DoubleType()),
        T.StructField("note_evaluation_actuelle", T.DoubleType()),
        T.StructField("heures_supplementaires", T.LongType()),
        T.StructField("augmentation_salaire_precedente", T.DoubleType()),
        T.StructField("augementation_salaire_precedente", T.DoubleType()),
        T.StructField("nombre_heures_travailless", T.DoubleType()),
        T.StructField("improvement_evaluation", T.DoubleType()),
        T.StructField("total_satisfaction", T.DoubleType()),
        T.StructField("work_mobility", T.DoubleType()),
        T.StructField("date_ingestion", T.TimestampType()),
    ]
)
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]

PREDICTION_COLUMNS = [
    "batch_id",
    "position",
    "id_employee",
    "prediction",
    "probability",
    "risk_category",
    "log_odds",
    "message",
    "trace_id",
]
