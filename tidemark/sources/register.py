"""The company-register record layout that landing files carry.

Producers drop JSON records of this shape into ``landing/<source>/...``.
Dates and timestamps arrive as ISO-8601 text and are parsed by the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The declared record schema, in the producers' field order.
RECORD_DDL = (
    "_id BIGINT, siren STRING, siret STRING, nom_raison_sociale STRING, "
    "activite_principale STRING, annee_categorie_entreprise STRING, "
    "annee_tranche_effectif_salarie STRING, tranche_effectif_salarie STRING, "
    "categorie_juridique STRING, date_creation STRING, date_fermeture DATE, "
    "etat_administratif STRING, capital_eur DECIMAL(20,2), "
    "siege STRUCT<adresse: STRING, code_postal: STRING, commune: STRING, "
    "latitude: DOUBLE, longitude: DOUBLE>, "
    "complements STRUCT<collectivite_territoriale: STRUCT<code: STRING, code_insee: STRING, "
    "elus: ARRAY<STRUCT<nom: STRING, prenoms: STRING, age: BIGINT, fonction: STRING>>>, "
    "convention_collective_renseignee: BOOLEAN, est_entrepreneur_individuel: BOOLEAN, "
    "liste_idcc: ARRAY<STRING>>, "
    "dirigeants ARRAY<STRUCT<nom: STRING, prenoms: STRING, qualite: STRING, "
    "annee_de_naissance: INT>>, "
    "finances ARRAY<STRUCT<annee: INT, ca: BIGINT, resultat_net: DOUBLE>>, "
    "tags ARRAY<STRING>, coordonnees_historiques ARRAY<ARRAY<DOUBLE>>, "
    "identifiants MAP<STRING, STRING>, date_mise_a_jour TIMESTAMP"
)

# Provenance columns a landing scan adds to every record.
PROVENANCE = ("_source", "_file", "_landed_at")


def record_schema() -> T.StructType:
    return T.StructType.fromDDL(RECORD_DDL)


# Keys of the metadata sidecar stored in every batch folder.
SIDECAR_DDL = (
    "source STRING, batch STRING, producer STRING, schema_version STRING, "
    "declared_count STRING, delivered_at STRING, contact STRING, notes STRING"
)
