"""Small tables built by the tests.  All ids, addresses and ratings here are
made up for the tests."""

BUSINESS_ROWS = [
    ("b1", "1 University AvePalo Alto, CA 94301", "List(American (New), Restaurants)"),
    ("b2", "2 Stanford Shopping CenterPalo Alto, CA 94304", "List(Beer, Wine & Spirits, Restaurants)"),
    ("b3", "3 Serra MallStanford, CA 94305", "List(Cafes)"),
    ("b3", "3 Serra MallStanford, CA 94305", "List(Cafes)"),
    ("b4", "4 Bay RdEast Palo Alto, CA 94303", "List()"),
    ("b5", "5 palo alto wayAustin, TX 78701", "List(Gyms)"),
    ("b6", "6 Campus DrStanford,,  CA 94305", "List(Parks)"),
]

REVIEW_ROWS = [
    ("r1", "u1", "b1", 5.0),
    ("r2", "u2", "b1", 5.0),
    ("r3", "u3", "b1", 2.0),
    ("r4", "u1", "b2", 4.0),
    ("r5", "u2", "b3", 3.0),
    ("r6", "u2", "b3", 3.0),
    ("r7", "u2", "b6", 3.0),
    ("r8", "u3", "b9", 5.0),
    ("r9", "u1", "b5", 1.0),
]

# The six-edge graph of the original graph job; every label ends in a blank.
EDGE_ROWS = [
    ("A ", "D ", 1), ("A ", "F ", 1), ("A ", "G ", 3),
    ("B ", "E ", 51), ("B ", "F ", 79), ("C ", "A ", 10),
]

BUSINESS_SCHEMA = "business_id string, full_address string, categories_raw string"
REVIEW_SCHEMA = "review_id string, user_id string, business_id string, stars double"
EDGE_SCHEMA = "src string, dst string, weight int"
