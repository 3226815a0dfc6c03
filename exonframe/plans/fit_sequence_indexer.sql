-- uses: vocabulary
SELECT token, n, code FROM vocabulary
