-- The top-level columns whose normalized names start with DATE or ANNEE.
SELECT annee_categorie_entreprise AS ANNEE_CATEGORIE_ENTREPRISE,
       annee_tranche_effectif_salarie AS ANNEE_TRANCHE_EFFECTIF_SALARIE,
       date_creation AS DATE_CREATION, date_fermeture AS DATE_FERMETURE,
       timezone('UTC', date_mise_a_jour) AS DATE_MISE_A_JOUR
FROM company_records
