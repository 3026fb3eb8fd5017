"""Declared schemas of the raw exports, used by ingestion and by streaming readers."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S, L, TS, B = StringType(), LongType(), TimestampNTZType(), BooleanType()

VOICE_TRAFFIC = _schema(("caller_msisdn", S), ("equipment_identity", S), ("op_called_msisdn", S), ("nombre", S),
                        ("dureeappel", S), ("destination", S), ("traffic_direction", S), ("traffic_type", S),
                        ("event_time", TS), ("day", S))
LOCATIONS = _schema(("msisdn", S), ("ca_cr_commune", S), ("slot", S), ("day", S))
RECHARGES = _schema(("msisdn", S), ("marche", S), ("montant", L), ("day", S))
CARE_CASES = _schema(*[(c, S) for c in (
    "IncidentId", "TicketNumber", "kib_MotifName", "SubjectIdName", "kib_TypeOffreName", "kib_CategorieName",
    "kib_verbatimclientName", "kib_solutionapporteeName", "ProductIdName", "Title", "kib_numromobile", "kib_Univers",
    "kib_numappelant", "kib_fragilite", "kib_categorieclient", "kib_motiffragilite",
    "kib_Commentairedelasolutionapporte", "kib_nombrederetiration", "kib_caseorigineName", "year", "month", "day")])
CARE_CALLS = _schema(("activityid", S), ("phonenumber", S), ("subject", S), ("kib_groupedetraitementdelagentname", S),
                     ("kib_genesyscallduration", L), ("kib_humeurname", S), ("kib_dureedetraitement", S),
                     ("kib_ClientappelantName", S), ("actualstart", TS), ("actualend", TS), ("modifiedon", TS),
                     ("description", S), ("actualdurationminutes", L), ("kib_clientobjetdeappel", S),
                     ("kib_dureeattenteclient", L), ("kib_humeur", S), ("isbilled", B), ("kib_languename", S))
CASE_LINKS = _schema(("Record1Id", S), ("Record2Id", S), ("Name", S), ("createdon", TS))

DECLARED = {
    "voice_traffic": VOICE_TRAFFIC,
    "locations": LOCATIONS,
    "recharges": RECHARGES,
    "care_cases": CARE_CASES,
    "care_calls": CARE_CALLS,
    "case_links": CASE_LINKS,
}
