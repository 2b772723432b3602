-- One unit per abbreviation the lookup lacks, named by the accepted observation with the smallest seq.
WITH {validated_feed}
SELECT unit_abbrev AS abbreviation, arg_min(unit_name, seq) AS name FROM accepted
WHERE unit_abbrev IS NOT NULL AND unit_abbrev NOT IN (SELECT abbreviation FROM units)
GROUP BY unit_abbrev
