-- One row per element of every non-empty officer list, with its 0-based position.
SELECT _id, _file, CAST(pos - 1 AS INTEGER) AS pos, el.nom AS nom, el.prenoms AS prenoms, el.qualite AS qualite,
       el.annee_de_naissance AS annee_de_naissance
FROM (SELECT _id, _file, UNNEST(dirigeants) AS el, generate_subscripts(dirigeants, 1) AS pos FROM company_records)
