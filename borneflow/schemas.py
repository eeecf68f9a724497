"""Schemas of the feeds handled by the library."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the national consolidated feed, in delivery order; all are text.
NATIONAL_COLUMNS = [
    "nom_amenageur", "siren_amenageur", "contact_amenageur", "nom_operateur",
    "contact_operateur", "telephone_operateur", "nom_enseigne", "id_station_itinerance",
    "id_station_local", "nom_station", "implantation_station", "adresse_station",
    "code_insee_commune", "coordonneesXY", "nbre_pdc", "id_pdc_itinerance", "id_pdc_local",
    "puissance_nominale", "prise_type_ef", "prise_type_2", "prise_type_combo_ccs",
    "prise_type_chademo", "prise_type_autre", "gratuit", "paiement_acte", "paiement_cb",
    "paiement_autre", "tarification", "condition_acces", "reservation", "horaires",
    "accessibilite_pmr", "restriction_gabarit", "station_deux_roues", "raccordement",
    "num_pdl", "date_mise_en_service", "observations", "date_maj", "cable_t2_attache",
    "last_modified", "datagouv_dataset_id", "datagouv_resource_id",
    "datagouv_organization_or_owner", "consolidated_longitude", "consolidated_latitude",
    "consolidated_code_postal", "consolidated_commune", "consolidated_is_lon_lat_correct",
    "consolidated_is_code_insee_verified",
]

NATIONAL_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in NATIONAL_COLUMNS])

# The Paris city feed, typed as its reader infers it.
PARIS_SCHEMA = T.StructType([
    T.StructField("id_pdc_itinerance", T.StringType()),
    T.StructField("id_station_itinerance", T.StringType()),
    T.StructField("nom_station", T.StringType()),
    T.StructField("adresse_station", T.StringType()),
    T.StructField("code_insee_commune", T.IntegerType()),
    T.StructField("arrondissement", T.IntegerType()),
    T.StructField("coordonneesXY", T.StringType()),
    T.StructField("nbre_pdc", T.IntegerType()),
    T.StructField("puissance_nominale", T.DoubleType()),
    T.StructField("prise_type_2", T.BooleanType()),
    T.StructField("prise_type_combo_ccs", T.BooleanType()),
    T.StructField("gratuit", T.BooleanType()),
    T.StructField("horaires", T.StringType()),
    T.StructField("accessibilite_pmr", T.StringType()),
    T.StructField("nom_operateur", T.StringType()),
    T.StructField("date_mise_en_service", T.StringType()),
    T.StructField("date_maj", T.StringType()),
    T.StructField("statut_pdc", T.StringType()),
])

# One delivered change of the national feed.
CHANGE_SCHEMA = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("last_modified", T.TimestampType()),
    T.StructField("action", T.StringType()),
    T.StructField("id_pdc_itinerance", T.StringType()),
    T.StructField("id_station_itinerance", T.StringType()),
    T.StructField("nom_operateur", T.StringType()),
    T.StructField("code_insee_commune", T.StringType()),
    T.StructField("consolidated_commune", T.StringType()),
    T.StructField("coordonneesXY", T.StringType()),
    T.StructField("puissance_nominale", T.StringType()),
    T.StructField("date_mise_en_service", T.StringType()),
    T.StructField("date_maj", T.StringType()),
    T.StructField("delivery_file", T.StringType()),
])

# A change as it sits in a delivery file: the file name is not a column.
CHANGE_FILE_SCHEMA = T.StructType([f for f in CHANGE_SCHEMA.fields if f.name != "delivery_file"])

COMMUNE_SCHEMA = T.StructType([
    T.StructField("code_insee", T.StringType()),
    T.StructField("nom_commune", T.StringType()),
    T.StructField("code_postal", T.StringType()),
    T.StructField("code_departement", T.StringType()),
    T.StructField("population", T.LongType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
])

PARTITION_KEYS = ["year", "month", "day"]
