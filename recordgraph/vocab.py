"""Vocabulary of the built-in catalogue mapping: namespaces, fixed IRIs and codes.

The values here are part of the output format, so they are stated once, in
full, and every other module refers to them by name.
"""

# The seven prefix bindings of every record graph, in declaration order.
PREFIXES = (
    ("dc", "http://purl.org/dc/elements/1.1/"),
    ("rdf", "http://www.w3.org/1999/02/22-rdf-syntax-ns#"),
    ("skos", "http://www.w3.org/2004/02/skos/core#"),
    ("map", "http://dp.la/about/map/"),
    ("edm", "http://www.europeana.eu/schemas/edm/"),
    ("ore", "http://www.openarchives.org/ore/terms/"),
    ("dcterms", "http://purl.org/dc/terms/"),
)
NS = dict(PREFIXES)

# XML Schema datatypes given to JSON numbers and booleans.
XSD = "http://www.w3.org/2001/XMLSchema#"
XSD_INTEGER = XSD + "integer"
XSD_DOUBLE = XSD + "double"
XSD_BOOLEAN = XSD + "boolean"

# The hub agent named in every record graph, and the base of thumbnail IRIs.
HUB_AGENT_IRI = "http://dp.la/api/contributor/cdl"
HUB_AGENT_LABEL = "California Digital Library"
THUMBNAIL_BASE = "https://thumbnails.calisphere.org/clip/150x150/"


def iri(prefix: str, local: str) -> str:
    """Full IRI of ``prefix:local`` for one of the seven bound prefixes."""
    return NS[prefix] + local


RDF_TYPE = iri("rdf", "type")

# Keys of a source record that the mapping reads. url_item and
# reference_image_md5 are single strings; the rest are lists.
STRING_FIELDS = ("url_item", "reference_image_md5")
LITERAL_FIELDS = ("title_ss", "identifier_ss", "rights_ss", "publisher_ss", "type")
NODE_FIELDS = ("date_ss", "contributor_ss", "creator_ss", "collection_name")
PROVIDER_FIELDS = ("campus_name", "repository_name")
# List fields in the order the mapping visits them (validation order).
LIST_FIELDS = (
    "title_ss", "date_ss", "identifier_ss", "rights_ss", "contributor_ss",
    "creator_ss", "collection_name", "publisher_ss", "type",
    "campus_name", "repository_name",
)
READ_FIELDS = STRING_FIELDS + LIST_FIELDS

# Error codes, in the order the checks run; the first failing one wins.
INVALID_UTF8 = "INVALID_UTF8"
MALFORMED_JSON = "MALFORMED_JSON"
MISSING_REQUIRED = "MISSING_REQUIRED"
TYPE_MISMATCH = "TYPE_MISMATCH"
EMPTY_PROVIDER = "EMPTY_PROVIDER"
INVALID_IRI = "INVALID_IRI"
ERROR_CODES = (INVALID_UTF8, MALFORMED_JSON, MISSING_REQUIRED, TYPE_MISMATCH,
               EMPTY_PROVIDER, INVALID_IRI)

# The Avro envelope of an original record: name, namespace, one string field.
ORIGINAL_RECORD_SCHEMA = """{
    "namespace": "dpla",
    "type": "record",
    "name": "OriginalRecord",
    "fields": [
        {"name": "body", "type": "string"}
    ]
}"""

# Spark's built-in Avro file format, addressed by class name so that it
# resolves without a short-name registration.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Hadoop's default compression codec for SequenceFiles.
DEFAULT_CODEC = "org.apache.hadoop.io.compress.DefaultCodec"
