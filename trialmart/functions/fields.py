"""Field paths within the nested `study` struct column."""

from functools import reduce
from operator import getitem

from pyspark.sql import Column

_PROTOCOL = "study.protocolSection"

NCT_ID = f"{_PROTOCOL}.identificationModule.nctId"
BRIEF_TITLE = f"{_PROTOCOL}.identificationModule.briefTitle"
OFFICIAL_TITLE = f"{_PROTOCOL}.identificationModule.officialTitle"
OVERALL_STATUS = f"{_PROTOCOL}.statusModule.overallStatus"
WHY_STOPPED = f"{_PROTOCOL}.statusModule.whyStopped"
START_DATE = f"{_PROTOCOL}.statusModule.startDateStruct.date"
COMPLETION_DATE = f"{_PROTOCOL}.statusModule.completionDateStruct.date"
PRIMARY_COMPLETION_DATE = f"{_PROTOCOL}.statusModule.primaryCompletionDateStruct.date"
STUDY_TYPE = f"{_PROTOCOL}.designModule.studyType"
PHASES = f"{_PROTOCOL}.designModule.phases"
ENROLLMENT = f"{_PROTOCOL}.designModule.enrollmentInfo.count"
INTERVENTIONS = f"{_PROTOCOL}.armsInterventionsModule.interventions"
LEAD_SPONSOR = f"{_PROTOCOL}.sponsorCollaboratorsModule.leadSponsor"
COLLABORATORS = f"{_PROTOCOL}.sponsorCollaboratorsModule.collaborators"
CONDITIONS = f"{_PROTOCOL}.conditionsModule.conditions"
LOCATIONS = f"{_PROTOCOL}.contactsLocationsModule.locations"
HAS_RESULTS = "study.hasResults"


def of(study: Column, path: str) -> Column:
    """Return the field at `path` from any study struct, such as an array element."""
    return reduce(getitem, path.split(".")[1:], study)
