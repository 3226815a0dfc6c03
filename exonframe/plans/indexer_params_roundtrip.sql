-- uses: vocabulary
SELECT token, code FROM vocabulary
