-- DuckDB has no CRC-32, so each distinct word's is worked out bit by bit.
WITH words AS (
    SELECT doc_id, is_target, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS word
    FROM (SELECT doc_id, false AS is_target, text FROM documents
          UNION ALL SELECT NULL, true, text FROM benchmark)
), spellings AS (
    SELECT word, CAST(encode(word) AS BIT) AS bits FROM (SELECT DISTINCT word FROM words)
), buckets AS (
    SELECT word, xor(4294967295, list_reduce(
        [get_bit(bits, xor(place, 7)::INT)::BIGINT FOR place IN range(bit_length(bits))],
        lambda crc, low: xor(crc >> 1, IF(xor(crc, low) & 1 = 1, 3988292384, 0)),
        4294967295)) % 10000 AS bucket
    FROM spellings
), features AS (
    SELECT doc_id, is_target, bucket FROM words JOIN buckets USING (word)
), counts AS (
    SELECT bucket, count_if(NOT is_target)::DOUBLE AS s, count_if(is_target)::DOUBLE AS t
    FROM features GROUP BY bucket
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000))))::BIGINT AS gain
    FROM counts
), scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(sum(gain), 0)::BIGINT AS weight,
        weight + floor(-1000 * ln(-ln(
            (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296)))::BIGINT
            AS score
    FROM documents LEFT JOIN features USING (doc_id) LEFT JOIN gains USING (bucket)
    GROUP BY doc_id
), placed AS (
    SELECT doc_id, row_number() OVER (ORDER BY score DESC, doc_id) AS rank
    FROM scored WHERE n_features >= 20
    QUALIFY rank <= count(*) OVER () // 10
)
SELECT scored.*, rank FROM scored LEFT JOIN placed USING (doc_id)
