"""Vocabularies, cut points, widths and seed rows of the cadet warehouse.

These are data, not logic: the generic operators take them as arguments.
Spellings are listed in their upper-cased, trimmed form because matching is on
``normalized(value)``; every canonical label also matches itself.
"""

from __future__ import annotations

# Gender spellings to labels; anything else keeps its trimmed value ("M" stays "M").
GENDER = {"Male": ["MALE"], "Female": ["FEMALE"]}

# University spellings merged into one college name.
COLLEGE = {
    "Delhi Technological University (DTU)": [
        "D.T.U.",
        "DTU",
        "DELHI TECHNOLOGICAL UNI",
        "DELHI TECHNOLOGICAL UNIVERSITY",
    ]
}

# Squadron prefixes, tested in this order ("Charlie Sq" is Charlie).
SQUADRON_PREFIXES = [("ALPHA", "Alpha"), ("BRAVO", "Bravo"), ("CHARLIE", "Charlie"), ("DELTA", "Delta")]

# Enrolment statuses in survivorship priority order (Active wins); other
# values, Withdrawn included, keep their trimmed spelling and rank last.
ENROLLMENT_STATUS = ["Active", "Enrolled", "Completed", "Passed Out", "Inactive"]
ENROLLMENT_OTHER_PRIORITY = 6

# Attendance status is a closed vocabulary: these spellings are Present,
# everything else (NULL, Leave, accented spellings) is Absent.
ATTENDANCE_STATUS = {"Present": ["PRESENT", "P"]}
ATTENDANCE_DEFAULT = "Absent"

# Camp type spellings to conformed codes.
CAMP_TYPE = {
    "CATC": ["CATC", "CAT CAMP"],
    "NIC": ["NIC"],
    "TSC": ["TSC"],
    "Army Attachment": ["ARMY ATTACHMENT", "ARMY ATT."],
    "ALC": ["ALC"],
    "RDC": ["RDC", "REPUBLIC DAY CAMP"],
    "EBSB": ["EBSB"],
}

# Camp location typos to place names; unknown places keep their trimmed value.
CAMP_LOCATION = {
    "Delhi": ["DELHI", "DEHLI"],
    "Rajasthan": ["RAJASTHAN", "RAJASTAN"],
    "Kerala": ["KERALA", "KERLA"],
    "Punjab": ["PUNJAB", "PUNJAAB"],
    "Himachal Pradesh": ["HIMACHAL PRADESH", "HIMACHAL PRDESH"],
    "Uttarakhand": ["UTTARAKHAND", "UTRAKHAND"],
    "Assam": ["ASSAM", "ASAM"],
}

# Rank spellings to codes; other values are upper-cased.
RANK_NAME = {"CDT": ["CADET"], "SGT": ["SERGEANT"], "JUO": ["J U O"], "LCPL": ["L/CPL"]}

# Rank codes from highest (level 1) to lowest; unknown codes are level 8.
RANK_LEVELS = ["SUO", "JUO", "CQMS", "CSM", "SGT", "CPL", "LCPL", "CDT"]
RANK_DEFAULT_LEVEL = 8
DEFAULT_RANK = "CDT"

# Certificate stage spellings to codes; other values are upper-cased ("D" stays).
CERTIFICATE_TYPE = {"A": ["A", "A CERT"], "B": ["B", "B CERT"], "C": ["C", "C CERT"]}

# Grade cut points by passing year: the grade is the first of A, B, C whose
# cut point is at least the percent rank, otherwise F.
GRADE_CUTS = {
    2023: (0.80, 0.93, 0.98),
    2024: (0.50, 0.85, 0.96),
    2025: (0.85, 0.94, 0.98),
    2026: (0.65, 0.88, 0.97),
}
DEFAULT_GRADE_CUTS = (0.70, 0.90, 0.97)
GRADE_LABELS = ("A", "B", "C")
FAIL_GRADE = "F"

# Retry grade from the last digit of the cadet id's digits: 0 gives C, 1 or 2
# gives B, any other digit A.
RETRY_GRADE_BY_DIGIT = {0: "C", 1: "B", 2: "B"}
RETRY_DEFAULT_GRADE = "A"
RETRY_SUFFIX = "-R"

# Grades that do not count as a pass (NULL does not either).
NOT_PASSED = ["F", "D"]

# Enrolment statuses (upper-cased) that make a cadet inactive; NULL is active.
INACTIVE_STATUSES = ["COMPLETED", "PASSED OUT", "WITHDRAWN"]

# Seed dimensions: (rank_id, rank_name, rank_level, rank_description).
DIM_RANK_ROWS = [
    (1, "SUO", 1, "Senior Under Officer"),
    (2, "JUO", 2, "Junior Under Officer"),
    (3, "CQMS", 3, "Company Quartermaster Sergeant"),
    (4, "CSM", 4, "Company Sergeant Major"),
    (5, "SGT", 5, "Sergeant"),
    (6, "CPL", 6, "Corporal"),
    (7, "LCPL", 7, "Lance Corporal"),
    (8, "CDT", 8, "Cadet"),
]

# (certificate_id, certificate_name, certificate_level, requirements, typical_year).
DIM_CERTIFICATE_ROWS = [
    (1, "A", 1, "Advanced Certificate - 3rd year completion with merit", 3),
    (2, "B", 2, "Intermediate Certificate - 2nd year completion", 2),
    (3, "C", 3, "Basic Certificate - 1st year completion", 1),
]

# (camp_id, camp_type, camp_description, is_mandatory, typical_duration_days).
DIM_CAMP_ROWS = [
    (1, "CATC", "Combined Annual Training Camp", 1, 14),
    (2, "NIC", "National Integration Camp", 0, 12),
    (3, "TSC", "Thal Sainik Camp", 0, 12),
    (4, "Army Attachment", "Army Attachment Camp", 0, 15),
    (5, "ALC", "Advanced Leadership Camp", 0, 12),
    (6, "RDC", "Republic Day Camp", 0, 30),
    (7, "EBSB", "Ek Bharat Shreshtha Bharat", 0, 10),
]

# Calendar range of dim_date, both ends included.
CALENDAR_START = "2020-01-01"
CALENDAR_END = "2030-12-31"

# Declared widths (characters) of the cleaned layer's text columns.
CLEANED_WIDTHS = {
    "registration": {
        "dli_number": 20, "full_name": 100, "gender": 10, "aadhaar_number": 20, "email": 100,
        "mobile_number": 15, "alternate_mobile_number": 15, "city": 50, "state": 50,
        "pincode": 10, "father_name": 100, "mother_name": 100, "college": 100, "course": 100,
        "college_roll_number": 50,
    },
    "ncc_unit": {
        "dli_number": 20, "unit": 100, "directorate": 100, "group_name": 100, "squadron": 100,
        "enrollment_status": 30,
    },
    "attendance": {"dli_number": 20, "attendance_status": 20},
    "camp_details": {"dli_number": 20, "camp_type": 50, "camp_location": 100},
    "rank_details": {"dli_number": 20, "rank_name": 30},
    "certificate_results": {"dli_number": 20, "certificate_type": 20, "grade": 10},
}

# Decimal(5,2) holds percentages below 1000.
PERCENT_LIMIT = 1000
