"""Constants shared by all pipeline stages: crew roles, search fields and the search menu."""

# Infobox keys for crew members, in the order used by every export.
ROLES = (
    "director",
    "producer",
    "screenplay",
    "writer",
    "story",
    "music",
    "cinematography",
    "editing",
)

# The role assigned to actors when crew and cast share one table.
CAST_ROLE = "cast"

# Fields that are stored and searchable in the index.
INDEXED_ROLES = ("director", "producer", "screenplay")
PEOPLE_FIELDS = (*INDEXED_ROLES, "movie_cast")
INDEXED_FIELDS = ("title", *PEOPLE_FIELDS)

# Maps each search menu option to the field it searches.
MENU_FIELDS = {"1": "title", "2": "director", "3": "producer", "4": "screenplay"}
QUIT_OPTION = "q"

# Maximum number of films returned per search.
MAX_HITS = 50

CAST_TYPE = "array<struct<actor: string, character_name: string>>"
PAGE_VERSION_TYPE = "struct<edited_at: timestamp, in_snapshot: boolean, rev_id: bigint>"
