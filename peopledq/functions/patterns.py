"""Regular expressions shared by the validators (Java regex syntax).

``\\z`` anchors the true end of the string; Java's ``$`` would also accept a
final newline.  Replacement strings use ``$1``.
"""

# Email address: local part, '@', domain, '.', top-level domain of 2+ ASCII letters.
EMAIL = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# Phone or mobile contact value: optional '+', then digits, space/tab, '-', '(' or ')'.
PHONE = r"^\+?[0-9 \t\-()]+\z"

# Well-formed compact National Insurance number: two letters, six digits, one letter.
NINO = r"^[A-Z]{2}[0-9]{6}[A-Z]\z"

# Compact NI number whose body may hold letter-for-digit typos O, S or I.
NINO_TYPO = r"^[A-Z]{2}[0-9OSI]{6}[A-Z]\z"

# UK postcode: GIR 0AA, or an outward code, a space, and the inward code (case-insensitive).
POSTCODE = (
    r"(?i)^(GIR 0AA|([A-Z][A-HJ-Y]?[0-9]{1,2}|[A-Z][0-9][A-Z]|[A-Z][A-HJ-Y][0-9]?[A-Z]) [0-9][A-Z]{2})\z"
)

# Upper-cased UK postcode with the separating space missing; groups are outward and inward codes.
POSTCODE_NO_SPACE = r"^([A-Z]{1,2}[0-9][A-Z0-9]?)([0-9][A-Z]{2})\z"

# Leading house number of an address line: digits and the letters straight after them.
BUILDING_NUMBER = r"^[0-9]+[A-Za-z]*"

# Sub-building (flat, unit, ...) anywhere in an address line, case-insensitive.
SUB_BUILDING = r"(?i)(APT|FL|UNIT|SUITE|FLAT)[ \t]*[0-9]+[A-Za-z]*"

# Job-title standardisation rules, case-insensitive; the later rule wins when both match.
SOFTWARE_TITLE = r"(?i)(Software Eng|SW Eng|Programmer Analyst)"
SALES_TITLE = r"(?i)(Sales Rep|Account Executive)"

# Zero-width split point: just after any character that is not a Unicode letter or digit.
WORD_START = r"(?<=[^\p{L}\p{N}])"

# White space in names and address lines: space or tab.
WHITE_SPACE_RUN = r"[ \t]+"
