"""Eight synthetic records on two pages, small enough to verify every table and report by hand."""

from tests.builders import study

US = "United States"

PAGES = {
    "page_0001.json": [
        study(
            "NCT01",
            status="COMPLETED",
            start="2015-01-01",
            end="2016-01-01",
            phases=["PHASE2", "PHASE3"],
            enrollment=100,
            interventions=[("DRUG", "Alpha"), ("RADIATION", "Beam")],
            lead=(" Acme Inc. ", "INDUSTRY"),
            collaborators=[("State U", "OTHER"), ("State U;", "NIH")],
            conditions=["Lung Cancer", "NSCLC", "Lung Cancer"],
            sites=[
                {"state": "Texas", "country": US},
                {"state": "Texas", "country": US},
                {"country": "France"},
            ],
            hasResults=True,
        ),
        study(
            "NCT02",
            status="TERMINATED",
            start="2015-06",
            end="2017",
            phases=["PHASE1", "PHASE2"],
            enrollment=25,
            interventions=[("BIOLOGICAL", None)],
            lead=("Acme Inc", "OTHER"),
            conditions=["lung cancer", ""],
            sites=[{}],
        ),
        study(None, lead=("Ghost", "NIH"), conditions=["Never Loaded"]),
        study(
            "NCT03",
            status="COMPLETED",
            start="2010",
            end="2010-01-01",
            phases=["PHASE3"],
            enrollment=10_001,
            lead=("State U", "NIH"),
            collaborators=[("...", None), ("State U", "NIH")],
            conditions=["NSCLC"],
            sites=[None, {"country": US}],
        ),
        study(
            "NCT04",
            status="COMPLETED",
            start="2009-12-31",
            end="2012-01-01",
            phases=["PHASE2"],
            enrollment=50,
            interventions=[("DRUG", None)],
            lead=("Old Lab", "NIH"),
            conditions=["NSCLC"],
            sites=[{"country": "Japan"}],
        ),
    ],
    "page_0002.json": [
        study(
            "NCT05",
            status="RECRUITING",
            start="2026-01-01",
            phases=[],
            enrollment=0,
            interventions=[("PROCEDURE", None)],
            lead=("No Class", None),
            collaborators=[("Old Lab", "FED")],
            hasResults=None,
        ),
        study(
            "NCT01",
            status="WITHDRAWN",
            lead=("Beta Co", "INDUSTRY"),
            collaborators=[("No Class", "OTHER")],
            conditions=["NSCLC", "Melanoma"],
            sites=[{"state": "Ohio", "country": US}],
        ),
        study("NCT06", start="2023-02-30"),
    ],
}

SPONSORS = [
    (1, "Acme Inc", "INDUSTRY"),
    (2, "State U", "OTHER"),
    (3, "Old Lab", "NIH"),
    (4, "No Class", None),
    (5, "Beta Co", "INDUSTRY"),
]
CONDITIONS = [(1, "Lung Cancer"), (2, "NSCLC"), (3, "lung cancer"), (4, "Melanoma")]

# Expected lines of each dashboard file, excluding the header, keyed by report number.
EXPECTED_REPORT_LINES = {
    "q1_1": ["4,2,1,1,63"],
    "q1_2": ["2010,PHASE3,1", "2015,PHASE2,1", "2015,PHASE3,1"],
    "q1_3": ["COMPLETED,2,50.0", "RECRUITING,1,25.0", "TERMINATED,1,25.0"],
    "q2_1": ["INDUSTRY,2,1,1,50.0", "OTHER,1,1,0,100.0"],
    "q2_2": [],
    "q2_3": ["INDUSTRY,2,365,1.0"],
    "q3_1": ["NSCLC,2,2,2", "Lung Cancer,1,1,1", "Melanoma,1,1,1", "lung cancer,1,0,0"],
    "q3_2": ["BIOLOGICAL,1,25.0", "DRUG,1,25.0", "PROCEDURE,1,25.0", "UNKNOWN,1,25.0"],
    "q3_3": ["2010,0,0,0,0,1", "2015,1,1,0,0,2"],
    "q4_1": ["United States,2,4", "France,1,1"],
    "q4_2": ["Ohio,1,1", "Texas,1,2"],
    "q4_3": ["INDUSTRY,2,2,1.00", "OTHER,1,1,1.00"],
}
