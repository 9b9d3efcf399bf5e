-- uses: pack_headlines
-- with: facts_with_targets as facts
FROM pack_headlines
