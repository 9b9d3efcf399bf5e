-- uses: target_additions
FROM facts UNION ALL BY NAME FROM target_additions
